SELECT * FROM sector_rotation QUALIFY year * 4 + quarter = max(year * 4 + quarter) OVER ()
