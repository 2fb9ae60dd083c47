"""The campus study: one consolidated student table, campus profiles and the pilot's consultant portfolios."""
