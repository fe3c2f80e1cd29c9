"""Reports over `stage_events`, which logs each stage of answering live questions.

A trace represents one submitted question. Its events may be missing, late or duplicated. Rows are
deduplicated by `event_id`, and results do not depend on arrival order.
"""
