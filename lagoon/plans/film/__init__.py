"""The film lake: raw -> trusted -> refined, then dashboard questions.

- :mod:`.zones`     land the CSV dump, trust CSV and landed JSON film files
- :mod:`.snapshot`  keep each API film's latest snapshot (an idempotent upsert)
- :mod:`.api`       curate raw API responses into film records and franchises
- :mod:`.refined`   the unified star schema and the earlier per-source model
- :mod:`.dashboard` dashboard questions and headline figures over the star
- :mod:`.pipeline`  the lake end to end: trust, refine, check and register
"""
