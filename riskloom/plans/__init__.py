"""Runnable jobs and reports that take ``(spark, root)``."""
