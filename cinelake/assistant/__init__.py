"""Text-to-SQL assistant: a language model generates the SQL, and Spark executes it."""
