"""Size estimates and safety checks based on inspecting Spark query plans before execution."""
