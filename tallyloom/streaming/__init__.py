"""The jobs kept up to date as line files arrive, with Structured Streaming.

Sources are folders into which line tables arrive as Parquet files; files are taken in arrival
(modification-time) order. Progress and operator state live in a checkpoint folder, so a stopped
job resumes where it left off. A batch replayed after a failure is neither lost nor counted twice
(see :mod:`tallyloom.streaming.jobs`).
"""
