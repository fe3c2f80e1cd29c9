"""Reports and derived tables over the film catalog.

The film tables have no enforced key constraints, so all jobs follow the same rules. String
comparisons are exact. Null ids never match. Duplicate rows multiply as they would in a SQL join,
unless a job states that it counts distinct values. Rankings break ties by id and then by name.

Most jobs pre-aggregate a table to one row per id, join it to the next table, and aggregate again.
Duplicates are carried as counts, which avoids join fan-out for rows that will only be summed.
"""
