"""Maintain user profile history (SCD Type 2) from a stream of changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grandstand.models.staging import stage
from grandstand.models.users import (
    PROFILE_COLUMNS,
    get_change_states,
    build_profile_versions,
    get_signup_states,
)
from grandstand.plans.batches import BatchJob
from grandstand.scratch import materialize
from grandstand.sources.schemas import USER_CHANGES
from grandstand.sources.snapshot import Snapshot
from grandstand.sources.upserts import KeyedTable


class UserHistory(BatchJob):
    """Maintains numbered profile versions for the staged `users`, handling out-of-order changes.

    A no-op change can take effect once a late-arriving change precedes it. All changes are
    therefore retained and used to recompute the versions of each user in a micro-batch.
    """

    EDITS = "profile_edits"
    HISTORY = KeyedTable("user_history", ["user_id"])

    def __init__(self, root: str, users: DataFrame) -> None:
        super().__init__(users.sparkSession, root)
        self.users = users

    def create_tables(self, snapshot: Snapshot) -> None:
        initial_versions = get_signup_states(self.users).withColumns(
            {"version_no": F.lit(1), "valid_to": F.lit(None).cast("timestamp")}
        )
        snapshot.create(self.EDITS, USER_CHANGES.schema, bucket_by=["user_id"])
        self.HISTORY.replace(
            snapshot,
            initial_versions.select(
                "user_id", "version_no", "valid_from", "valid_to", *PROFILE_COLUMNS
            ),
        )

    def merge(self, snapshot: Snapshot, batch_df: DataFrame) -> None:
        snapshot.append(self.EDITS, stage(batch_df, USER_CHANGES))
        affected_users = materialize(
            self.users.join(batch_df.select("user_id").distinct(), "user_id", "semi")
        )
        changes = snapshot.look_up(self.EDITS, affected_users)
        states = get_signup_states(affected_users).unionByName(
            get_change_states(changes, affected_users)
        )
        self.HISTORY.upsert(snapshot, build_profile_versions(states))

    def result(self) -> DataFrame:
        return self.HISTORY.read(self.open())
