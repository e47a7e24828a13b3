"""Relationships between components: subsystem hierarchy and version lineage."""

from pyspark.sql import DataFrame

from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.functions.numbers import address_number
from regatlas.operators.blocks import (
    component_headers,
    get_complete_identities,
    unmapped_blocks,
)
from regatlas.operators.graphs import connected_components, relabel
from regatlas.operators.joins import lookup_join, union
from regatlas.operators.versions import get_latest_versions
from regatlas.sources.store import SAVE_ORDER, Store
from regatlas.storage.scratch import materialize


def find_subsystem_links(store: Store) -> DataFrame:
    """Link blocks that have no sheet to another component with that name and vendor, using the latest versions."""
    versions = store.workbooks.join(
        get_complete_identities(store.vendor_rows), "workbook_id"
    )
    components = get_latest_versions(
        versions.select("vendor", "name", *SAVE_ORDER), "vendor", "name"
    )
    blocks = lookup_join(
        unmapped_blocks(store),
        components.select("workbook_id", "vendor"),
        "workbook_id",
    ).selectExpr(
        "workbook_id AS root_id",
        "row_idx",
        "vendor",
        "block AS name",
        f"{address_number('block_offset')} AS base_address",
    )
    links = lookup_join(blocks, components, ["vendor", "name"]).where(
        "root_id <> workbook_id"
    )
    return links.select("root_id", "row_idx", "workbook_id", "name", "base_address")


def flatten_subsystems(store: Store) -> DataFrame:
    """Enumerate all acyclic routes through the subsystem links, each with its cumulative base address.

    Each iteration extends the frontier (the longest routes). While the frontier is small, it is joined to all
    known routes, which doubles the depth. When it outnumbers the links, it is extended one link at a time,
    because most joins of two long routes would then contain a cycle.
    """
    links = find_subsystem_links(store).selectExpr(
        "root_id",
        "CAST(row_idx AS STRING) AS route",
        "workbook_id",
        "name",
        "base_address",
        "array(workbook_id) AS visited",
    )
    route_dfs = [materialize(links)]
    frontier, depth = route_dfs[0], 1
    n_links = frontier_size = frontier.count()
    while frontier_size:
        extensions, depth = (
            (union(route_dfs), 2 * depth)
            if frontier_size <= n_links
            else (route_dfs[0], depth + 1)
        )
        route_dfs.append(materialize(_extend_routes(frontier, extensions)))
        frontier = route_dfs[-1].where(f"size(visited) = {depth}")
        frontier_size = frontier.count()
    return union(route_dfs).selectExpr(
        "root_id",
        "route",
        "workbook_id",
        "name",
        "size(visited) AS depth",
        "base_address",
    )


def compute_component_lineage(store: Store) -> DataFrame:
    """Assign each workbook to a lineage: all versions transitively connected by a shared path or identity.

    The graph's vertices are paths and identities, which avoids generating pairs of versions of the same path.
    """
    headers = component_headers(store.vendor_rows).dropna(
        subset=["vendor", "library", "name"]
    )
    headers = headers.selectExpr(
        "workbook_id", "to_json(array(vendor, library, name)) AS identity"
    )
    versions = store.workbooks.selectExpr(*SAVE_ORDER, "concat('/', path) AS place")
    edges = (
        versions.join(headers, "workbook_id")
        .selectExpr("place AS src", "identity AS dst")
        .distinct()
    )

    sort_key = f"struct({', '.join(SAVE_ORDER)})"
    paths = versions.groupBy("place").agg(
        *aliased_exprs(
            oldest=f"min({sort_key})", latest=f"max({sort_key})", n_saves="count(*)"
        )
    )
    paths = relabel(
        with_sql_columns(paths, lineage="place"), connected_components(edges), "lineage"
    )
    lineages = paths.groupBy("lineage").agg(
        *aliased_exprs(
            lineage_id="min(oldest).workbook_id",
            latest_id="max(latest).workbook_id",
            n_workbooks="sum(n_saves)",
            n_paths="count(*)",
        )
    )
    with_lineage = lookup_join(
        versions,
        lookup_join(paths.select("place", "lineage"), lineages, "lineage"),
        "place",
    )
    return with_lineage.select(
        "workbook_id", "lineage_id", "latest_id", "n_workbooks", "n_paths"
    )


def _extend_routes(routes: DataFrame, extensions: DataFrame) -> DataFrame:
    tails = extensions.selectExpr("root_id AS workbook_id", "struct(*) AS tail")
    has_cycle = "arrays_overlap(array_append(visited, root_id), tail.visited)"
    joined = lookup_join(routes, tails, "workbook_id").where(f"NOT {has_cycle}")
    return joined.selectExpr(
        "root_id",
        "concat(route, '/', tail.route) AS route",
        "tail.workbook_id",
        "tail.name",
        "try_add(base_address, tail.base_address) AS base_address",
        "concat(visited, tail.visited) AS visited",
    )
