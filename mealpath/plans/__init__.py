"""Jobs of ``(spark, root)``: each loads the tables under ``root``, runs its
operators and returns the result DataFrame; jobs with side outputs write them
under a fresh folder of the session's shared folder."""
