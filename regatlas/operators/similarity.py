"""Exact Jaccard set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

The tokens of each set are ordered from rare to common. Two sets that meet the threshold must share
a token in their prefixes, so only those pairs become candidates and are verified on all their tokens.
There are no false negatives, and the most frequent tokens are the least likely to be used as join keys.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.graphs import connected_components, relabel
from regatlas.operators.joins import lookup_join, union
from regatlas.operators.lanes import deal, running, total
from regatlas.session import get_default_task_count
from regatlas.storage.scratch import materialize, materialize_dense

# A token is frequent when it appears in the prefix of more than this many sets.
FREQUENT_TOKEN_THRESHOLD = 32
SETS_PER_TILE = 512
TOKENS_PER_CHUNK = 4096


class SetIndex:
    """A prefix index of sets, built for one similarity threshold.

    `members_df` has one row per set and token: the BIGINT columns `id` and `token`, and the set's `size`.
    """

    def __init__(
        self,
        members_df: DataFrame,
        threshold: float,
        frequent_token_threshold: int = FREQUENT_TOKEN_THRESHOLD,
        tokens_per_chunk: int = TOKENS_PER_CHUNK,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self._members = members_df
        self._crowd = frequent_token_threshold
        self._tokens_per_chunk = tokens_per_chunk
        # Use an integer numerator and denominator so that rounding cannot drop pairs exactly on the threshold.
        self._above, self._below = Fraction(str(threshold)).as_integer_ratio()
        prefix_df = materialize_dense(self._leading_tokens())
        self._crowded = (
            prefix_df.groupBy("token")
            .agg(*aliased_exprs(n_sets="count(*)"))
            .where(f"n_sets > {frequent_token_threshold}")
        )
        self._leading = lookup_join(prefix_df, self._crowded, "token", "left").fillna(
            1, ["n_sets"]
        )

    def similar_pairs(self) -> DataFrame:
        """Return every pair `(src, dst)` at or above the threshold, with `n_shared` and `jaccard`."""
        return self._verify(self._meet(self._leading.where("early"), self._leading))

    def families(self) -> DataFrame:
        """Return the connected components of the similar pairs, as `node` and `component`.

        A set with a million near-duplicates has 10^12 similar pairs, of which very few are needed to
        connect it. Sets that share a frequent token are therefore first compared only within small random
        buckets. Those left unconnected are then compared exhaustively, which makes the result exact.
        """
        bucketed_df = with_sql_columns(
            self._leading, draw=f"explode(sequence(0, int(n_sets > {self._crowd})))"
        )
        bucketed_df = with_sql_columns(
            bucketed_df,
            tile=f"2 * pmod(xxhash64(id, token, draw), ceil(2 * n_sets / {self._crowd})) + draw",
        )
        edges_df = self._verify(self._pair_up(bucketed_df.where("early"), bucketed_df))
        labels_df = connected_components(edges_df.select("src", "dst"))
        if self._crowded.isEmpty():
            return labels_df

        # For each frequent token, only the sets outside its largest component still need comparing.
        frequent_df = relabel(
            with_sql_columns(self._leading.where("n_sets > 1"), family="id"),
            labels_df,
            "family",
        )
        component_sizes_df = frequent_df.groupBy("token", "family").agg(
            *aliased_exprs(share="count(*)")
        )
        largest_component_df = component_sizes_df.groupBy("token").agg(
            *aliased_exprs(largest="max_by(family, struct(share, family))")
        )
        frequent_df = materialize(
            with_sql_columns(
                lookup_join(frequent_df, largest_component_df, "token"),
                stray="family <> largest",
            )
        )
        candidate_dfs = [
            self._meet(
                frequent_df.where("stray AND early"), frequent_df, apart="family"
            ),
            self._meet(
                frequent_df.where("stray AND NOT early"),
                frequent_df.where("early AND NOT stray"),
                apart="family",
            ),
        ]
        known_edges_df = labels_df.selectExpr("node AS src", "component AS dst")
        return connected_components(
            union(
                [
                    known_edges_df,
                    self._verify(union(candidate_dfs)).select("src", "dst"),
                ]
            )
        )

    def _leading_tokens(self) -> DataFrame:
        """Return the prefix tokens of each set. `left` counts a token and those after it in its set.

        The smaller set of a similar pair allows fewer mismatches, so it must match on a shorter prefix, flagged `early`.
        """
        # Counting from the most frequent token allows tokens that occur in only one set to be dropped entirely.
        token_counts_df = materialize_dense(
            self._members.groupBy("token").agg(*aliased_exprs(weight="count(*)"))
        )
        shared_tokens_df = token_counts_df.where("weight > 1").selectExpr(
            "token", "-weight AS rarity"
        )
        ranked_df = materialize_dense(
            deal(self._members, ["token"], token_counts_df).each(
                lambda lane: lane.join(lane.rows, shared_tokens_df)
            )
        )
        numbered_df = running(ranked_df, ["id"], ["rarity", "token"], left=total("1"))
        in_short_prefix = (
            f"left * {self._above + self._below} >= size * {2 * self._above}"
        )
        prefix_df = numbered_df.where(f"left * {self._below} >= size * {self._above}")
        return prefix_df.selectExpr(
            "id", "size", "token", "left", f"{in_short_prefix} AS early"
        )

    def _meet(
        self, small_df: DataFrame, large_df: DataFrame, apart: str = "id"
    ) -> DataFrame:
        """Generate candidate pairs with a salted join, which spreads each frequent token across tasks by `tile`."""
        num_tiles_sql = f"ceil(n_sets / {SETS_PER_TILE})"
        replicated_df = with_sql_columns(
            small_df, tile=f"explode(sequence(0, {num_tiles_sql} - 1))"
        )
        return self._pair_up(
            replicated_df,
            with_sql_columns(large_df, tile=f"pmod(xxhash64(id), {num_tiles_sql})"),
            apart,
        )

    def _pair_up(
        self, left_df: DataFrame, right_df: DataFrame, apart: str = "id"
    ) -> DataFrame:
        """Join sets on token and tile, keeping pairs that differ in `apart` and have enough tokens left to reach the threshold."""

        def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
            columns = (
                f"struct(size, id) AS {alias}",
                f"left AS {alias}_left",
                f"{apart} AS {alias}_key",
            )
            # Tiles are small but compute-heavy, so set the partition count explicitly rather than by data size.
            tiled_df = df.selectExpr("token", "tile", *columns)
            return tiled_df.repartition(
                get_default_task_count(df.sparkSession), "token", "tile"
            ).hint("merge")

        positional_filter = self._enough("least(one_left, other_left)", "one", "other")
        pairs_df = prepare_join_side(left_df, "one").join(
            prepare_join_side(right_df, "other"), ["token", "tile"]
        )
        pairs_df = pairs_df.where(f"one_key <> other_key AND {positional_filter}")
        return pairs_df.selectExpr(
            "least(one, other) AS small", "greatest(one, other) AS large"
        )

    def _verify(self, candidates_df: DataFrame) -> DataFrame:
        """Keep candidates whose exact overlap meets the threshold. A large set is split into 2^k chunks, each matching one chunk of a smaller set."""
        num_chunks_template = (
            f"shiftleft(1L, int(ceil(log2(ceil({{}} / {self._tokens_per_chunk})))))"
        )
        chunked_members_df = with_sql_columns(
            self._members, chunk=f"pmod(token, {num_chunks_template.format('size')})"
        )
        chunks_df = chunked_members_df.groupBy("id", "chunk").agg(
            *aliased_exprs(tokens="collect_list(token)")
        )

        pairs_df = lookup_join(
            with_sql_columns(candidates_df.distinct(), id="large.id"), chunks_df, "id"
        ).selectExpr(
            "small",
            "large",
            "small.id AS id",
            f"pmod(chunk, {num_chunks_template.format('small.size')}) AS chunk",
            "tokens AS others",
        )
        overlap_exprs = aliased_exprs(
            n_shared="sum(size(array_intersect(tokens, others)))"
        )
        overlaps_df = (
            lookup_join(pairs_df, chunks_df, ["id", "chunk"])
            .groupBy("small", "large")
            .agg(*overlap_exprs)
        )
        return overlaps_df.where(self._enough("n_shared", "small", "large")).selectExpr(
            "small.id AS src",
            "large.id AS dst",
            "n_shared",
            "n_shared / (small.size + large.size - n_shared) AS jaccard",
        )

    def _enough(self, overlap_sql: str, left_col: str, right_col: str) -> str:
        return f"{overlap_sql} * {self._above + self._below} >= ({left_col}.size + {right_col}.size) * {self._above}"
