"""End-to-end jobs.  Each job takes ``(spark, root)``, where ``root`` is the
folder holding the shop tables, and returns a lazy DataFrame."""
