"""End-to-end reports. Each public function takes ``(spark, location, ...)`` and
returns a lazy DataFrame over the tables stored under ``location``."""
