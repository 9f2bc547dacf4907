"""Ready-made jobs, each a function ``(spark, folder of Parquet tables) -> DataFrame``."""

from keyflow.plans import accounts, archive, balances, colours, erasure, incremental, loading, purchases


def catalog() -> dict:
    """Every ready-made batch and run-after-run job by name (streaming jobs live in ``keyflow.streaming.jobs``)."""
    jobs = {}
    for module in (colours, balances, accounts, purchases, incremental, archive, erasure, loading):
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
