"""Per-key state for jobs that need each key's value both before and after a batch.

A streaming aggregate cannot emit a key's value from before the batch, and ``dropDuplicates`` sends
all rows of a hot key to one task. These jobs therefore aggregate each batch separately and store
the values in a change log alongside the checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.sinks.change_log import ChangeLog
from aislewise.workspace import materialize


def update_state(
    updates: DataFrame,
    key_cols: Sequence[str],
    combine: Callable[[Column, Column], Column],
    state_dir: str,
    batch_id: int,
) -> DataFrame:
    """Merge each key's ``value`` into its state, and return the keys whose state changed.

    Each row has the state ``before`` and ``after`` the batch; ``before`` is null for a new key.
    Both are persisted, so replaying a batch returns the same result.
    """
    updates = materialize(updates.select(*key_cols, "value"))
    dtypes = dict(updates.dtypes)
    fields = [*((name, dtypes[name]) for name in key_cols), ("batch_id", "bigint")]
    fields += [("before", dtypes["value"]), ("after", dtypes["value"])]
    log = ChangeLog(
        updates.sparkSession, state_dir, ", ".join(map(" ".join, fields)), key_cols
    )

    before, value = F.col("before"), F.col("value")
    changes = materialize(
        updates.join(log.look_up(updates).hint("merge"), list(key_cols), "left")
        .withColumn("is_replay", F.col("batch_id") == batch_id)
        .withColumn(
            "before", F.when(F.col("is_replay"), before).otherwise(F.col("after"))
        )
        .withColumn(
            "after", F.when(before.isNull(), value).otherwise(combine(before, value))
        )
        .filter(~before.eqNullSafe(F.col("after")))
        .select(*key_cols, "before", "after")
    )
    log.write(changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    return changes
