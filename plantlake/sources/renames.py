"""Post-commit renames that move published data to the paths external readers use.

A rename can't be part of the atomic manifest commit, so the transaction only records it. It is applied after the
commit, and a job interrupted between the two steps applies it on its next run.
"""

from collections.abc import Sequence

from plantlake.sources.files import HadoopFileSystem
from plantlake.sources.warehouse import Transaction, TableSnapshot


def plan_renames(
    txn: Transaction, table_name: str, renames: Sequence[tuple[str, str]]
) -> None:
    """Record renames relative to the output directory, replacing the table's previous, completed renames."""
    txn.record(f"{table_name} renames", list(renames))


def apply_pending_renames(snapshot: TableSnapshot, table_name: str) -> None:
    """Apply a table's recorded renames in order, skipping those already completed."""
    fs = HadoopFileSystem(snapshot.spark, snapshot.root)
    recorded_renames = snapshot.progress(f"{table_name} renames") or []
    renames = [
        (f"{snapshot.root}/{source}", f"{snapshot.root}/{target}")
        for source, target in recorded_renames
    ]
    if renames and fs.exists(renames[-1][0]):
        for source, target in renames:
            if fs.exists(source):
                fs.move(source, target)
