"""Jobs over the student-records tables; each takes ``(spark, root)``."""
