"""contentlake: PySpark jobs for analysing and migrating content-management data.

The library works on a snapshot of a content-management site: pages stored as
entity-attribute-value rows, two account realms (``web`` site users and ``mgr``
back-office users), roles and document groups that control access, the
business platform's own user store and a feed of change events.

Every operator takes and returns Spark DataFrames and is built from
DataFrame/SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the joins and shuffles.

Packages:

* ``sources``    -- typed readers and writers for the site tables and exports.
* ``functions``  -- column expressions (UID handling, slugs, names, locales,
  body rewrites) shared by the operators.
* ``operators``  -- generic table operators: attribute pivots, lookups,
  relation aggregates, table changes, tree and chain walks.
* ``plans``      -- the jobs themselves: page catalog, migration, page edits,
  access analytics, reports, user stores and synchronisation, snapshots; each
  has a ``run_<job>(spark, folder)`` entry.
* ``streaming``  -- Structured Streaming versions of the change-driven jobs
  and the change-feed ingest.
* ``jobs``       -- entry points that run a job and persist its tables.
"""

from contentlake.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
