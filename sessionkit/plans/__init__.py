"""Named reports and jobs.  Each public function takes (spark, base_dir), reads
the tables it needs from ``base_dir`` and returns a DataFrame."""
