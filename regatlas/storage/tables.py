"""Parquet tables with atomic commits, so that readers never see a partial write.

Every write goes to a new `commit=N` folder and takes effect only once its marker is in `_commits`, so a job that
fails midway leaves the table unchanged. Nothing is ever deleted: superseded commits stay in folders that Parquet
readers skip, and are left to the storage's retention policy. Concurrent writers are not supported.
"""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regatlas.storage.folders import Location

# Above this many live commits, a write compacts the newest ones to keep reads cheap.
MAX_LIVE_COMMITS = 16
BUCKET_BYTES = 128 * 2**20


class Table:
    """A table that each run fully overwrites. Any Parquet reader can open `path` and sees only the current rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def exists(self) -> bool:
        return bool(Location(self.spark, f"{self.path}/_commits").names())

    def read(self) -> DataFrame:
        """Read the latest commit. The DataFrame is valid until the table is overwritten."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        latest_commit_number = (
            Location(self.spark, f"{self.path}/_commits").next_number("") - 1
        )
        return self.spark.read.parquet(f"{self.path}/commit={latest_commit_number}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back. Previous commits are moved to `_superseded`."""
        folder = Location(self.spark, self.path)
        previous_commits = [
            name for name in folder.names() if name.startswith("commit=")
        ]
        commit_number = folder.next_number("commit=")
        df.write.parquet(f"{self.path}/commit={commit_number}")
        Location(self.spark, f"{self.path}/_commits/{commit_number:012d}").make_marker()
        for name in previous_commits:
            Location(self.spark, f"{self.path}/{name}").move_to(
                Location(self.spark, f"{self.path}/_superseded/{name}")
            )
        return self.spark.read.schema(df.schema).parquet(
            f"{self.path}/commit={commit_number}"
        )


class Commit(NamedTuple):
    """A write to a `LogTable`. It supersedes all earlier commits numbered `since` or higher."""

    number: int
    since: int
    buckets: int


class LogTable:
    """A table appended to in batches. Data files live under `_log`, since only the markers show which are live.

    Each commit is hash-partitioned on the `bucket_by` columns into at least `buckets` folders. Compacted commits
    get more buckets as they grow, so that a lookup reads at most about `BUCKET_BYTES` per key and commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: Sequence[str],
        buckets: int = 1,
    ):
        self.spark = spark
        self.path = str(path)
        self._schema = schema
        self._bucket_by = bucket_by
        self._buckets = buckets

    def exists(self) -> bool:
        return bool(self.live_commits())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot that later writes don't affect. With `near`, prune to the buckets its rows hash to."""
        commits = self.live_commits()
        num_buckets = math.lcm(*(commit.buckets for commit in commits))
        bucket_ids = range(num_buckets)
        if near is not None and num_buckets > 1:
            bucket_ids = [
                bucket
                for (bucket,) in near.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ]
        return self._rows(commits, bucket_ids).drop("commit")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back."""
        self._commit(df, self._buckets, since=0)
        return self.read()

    def append(self, df: DataFrame) -> None:
        self._commit(df, self._buckets)
        if len(commits := self.live_commits()) > MAX_LIVE_COMMITS:
            self._merge_newest(commits)

    def live_commits(self) -> list[Commit]:
        """Return the live commits, oldest first. All other commits and their markers are no longer needed."""
        live = []
        for marker in sorted(
            Location(self.spark, f"{self.path}/_log/_commits").names()
        ):
            commit = Commit(*map(int, marker.split(".")))
            live = [
                *(previous for previous in live if previous.number < commit.since),
                commit,
            ]
        return live

    def _merge_newest(self, commits: list[Commit]) -> None:
        """Compact the newest commits, stopping at the first one that is over twice their combined size.

        This size-tiered strategy limits write amplification: a row is rewritten less often as it ages.
        """
        sizes = [
            Location(self.spark, self._folder(commit.number)).size()
            for commit in commits
        ]
        start = len(commits) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        buckets = (
            self._buckets
            << (sum(sizes[start:]) // (BUCKET_BYTES * self._buckets)).bit_length()
        )
        all_bucket_ids = range(max(commit.buckets for commit in commits))
        compacted_df = self._rows(commits[start:], all_bucket_ids).drop("commit")
        self._commit(
            compacted_df if buckets > 1 else compacted_df.hint("rebalance"),
            buckets,
            since=commits[start].number,
        )

    def _commit(self, df: DataFrame, buckets: int, since: int | None = None) -> None:
        commit_number = Location(self.spark, f"{self.path}/_log").next_number("commit=")
        if buckets == 1:
            df.write.parquet(f"{self._folder(commit_number)}/bucket=0")
        else:
            bucketed_df = df.withColumn("bucket", self._bucket(buckets)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.partitionBy("bucket").parquet(self._folder(commit_number))
        marker = f"{commit_number:012d}.{commit_number if since is None else since}.{buckets}"
        Location(self.spark, f"{self.path}/_log/_commits/{marker}").make_marker()

    def _rows(self, commits: Sequence[Commit], buckets: Collection[int]) -> DataFrame:
        """Read the given buckets of `commits`, including each row's `commit` number."""
        paths = []
        for commit in commits:
            folder, bucket_names = self._folder(commit.number), {
                f"bucket={bucket % commit.buckets}" for bucket in buckets
            }
            paths += [
                f"{folder}/{name}"
                for name in Location(self.spark, folder).names()
                if name in bucket_names
            ]
        reader = self.spark.read.schema(f"{self._schema}, commit INT, bucket INT")
        return (
            (reader.option("basePath", f"{self.path}/_log") if paths else reader)
            .parquet(*paths)
            .drop("bucket")
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(buckets))

    def _folder(self, commit_number: int) -> str:
        return f"{self.path}/_log/commit={commit_number}"


class KeyedTable(LogTable):
    """A `LogTable` with merge-on-read upserts by key, bucketed by the first column in `keys`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        buckets: int = 1,
    ):
        super().__init__(spark, path, f"{schema}, withdrawn BOOLEAN", keys[:1], buckets)
        self.keys = list(keys)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        return super().read(near).where("withdrawn IS NULL").drop("withdrawn")

    def upsert(self, df: DataFrame, withdraw: DataFrame | None = None) -> None:
        """Replace all stored rows for each key in `df`, and delete keys that appear only in `withdraw`."""
        if withdraw is not None:
            df = df.unionByName(
                withdraw.selectExpr(*self.keys, "true AS withdrawn"),
                allowMissingColumns=True,
            )
        self.append(df)

    def _rows(self, commits: Sequence[Commit], buckets: Collection[int]) -> DataFrame:
        df = super()._rows(commits, buckets)
        if len(commits) < 2:
            return df
        latest_updates = (
            super()
            ._rows(commits[1:], buckets)
            .groupBy(*self.keys)
            .agg(F.max("commit").alias("commit"))
        )
        key_conditions = [f"stored.{key} <=> later.{key}" for key in self.keys]
        is_superseded = F.expr(
            " AND ".join([*key_conditions, "stored.commit < later.commit"])
        )
        return df.alias("stored").join(
            latest_updates.alias("later"), is_superseded, "left_anti"
        )
