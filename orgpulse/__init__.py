"""orgpulse: Spark jobs that score how much attention code repositories get.

The library reads hourly archives of public activity events (gzipped JSON lines),
turns them into a flat event table, profiles it, and ranks organisations by the
hype index of their repositories:

    repo_hype_index     = passive_count / (active_count + 1)   per (org_login, repo_name)
    avg_repo_hype_index = unweighted mean of repo_hype_index   per org_login
    max_repo_hype_index = maximum of repo_hype_index           per org_login

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
operators, so Catalyst prunes columns, pushes filters and plans partial aggregation.
"""

__version__ = "0.1.0"
