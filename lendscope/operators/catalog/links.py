"""Analysis of the foreign key graph of a schema's user tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    left,
    length,
    lit,
    stack,
    upper,
    when,
)

from lendscope.functions.lists import or_empty, sorted_set
from lendscope.functions.nulls import or_zero
from lendscope.functions.text import distinct_words
from lendscope.operators.catalog.model import TABLE, Catalog
from lendscope.operators.catalog.structure import get_foreign_key_constraints
from lendscope.plans import graphs
from lendscope.plans.communities import find_communities
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import top_n_per_group
from lendscope.plans.skew import find_hot_keys, lookup_join, salted_join

# Column name suffixes for nested-set bounds and for the discriminator of a polymorphic reference.
NESTED_SET_SUFFIXES = ("_LEFT", "_RIGHT")
POLYMORPHIC_SUFFIX = "_OBJECT_KIND"

_PARENT_TABLE_KEY = ["db_id", "ref_table"]


def get_table_links(catalog: Catalog) -> DataFrame:
    """Return one row per foreign key from user table ``table_name`` to user table ``ref_table``."""
    return (
        get_foreign_key_constraints(catalog, into=catalog.user_tables)
        .join(catalog.user_tables, TABLE, "left_semi")
        .select(*TABLE, "ref_table")
    )


def explode_link_ends(links: DataFrame) -> DataFrame:
    """Explode each link into one row per endpoint, with ``is_outgoing`` and the ``other`` table."""
    endpoints = stack(
        lit(2),
        "table_name",
        lit(True),
        "ref_table",
        "ref_table",
        lit(False),
        "table_name",
    )
    return links.select("db_id", endpoints.alias("table_name", "is_outgoing", "other"))


def compute_table_degrees(
    catalog: Catalog, links: DataFrame | None = None
) -> DataFrame:
    """Count each user table's outgoing and incoming links. Pass ``links`` if already computed."""
    links = get_table_links(catalog) if links is None else links
    count_exprs = {
        "links_out": count_if("is_outgoing"),
        "links_in": count_if(~col("is_outgoing")),
        "links_total": count("*"),
    }
    degrees = (
        explode_link_ends(links)
        .groupBy(*TABLE)
        .agg(*(c.alias(name) for name, c in count_exprs.items()))
    )
    return catalog.user_tables.join(degrees, TABLE, "left").fillna(0, list(count_exprs))


def get_most_connected_tables(
    catalog: Catalog, top_n: int, links: DataFrame | None = None
) -> DataFrame:
    """Return each snapshot's ``top_n`` tables by link count, with their rank in ``place``."""
    ranked = top_n_per_group(
        compute_table_degrees(catalog, links),
        ["db_id"],
        [desc("links_total"), "table_name"],
        top_n,
    )
    return ranked.select(*TABLE, "place", "links_total")


def get_schema_core(catalog: Catalog, top_n: int) -> DataFrame:
    """Return the most connected tables, each with its parent tables within that set."""
    links = materialize(get_table_links(catalog))
    core = materialize(get_most_connected_tables(catalog, top_n, links))
    parent_keys = core.select(*TABLE).toDF(*_PARENT_TABLE_KEY)
    parents = (
        lookup_join(
            links, parent_keys, _PARENT_TABLE_KEY, "left_semi", spread_by="table_name"
        )
        .groupBy(*TABLE)
        .agg(sorted_set("ref_table").alias("core_parents"))
    )
    return core.join(parents, TABLE, "left").withColumn(
        "core_parents", or_empty("core_parents")
    )


def find_hierarchy_tables(
    catalog: Catalog,
    links: DataFrame | None = None,
    bound_suffixes: tuple[str, str] = NESTED_SET_SUFFIXES,
) -> DataFrame:
    """Find user tables that are self-referencing or have a pair of nested-set bound columns."""
    links = get_foreign_key_constraints(catalog) if links is None else links
    self_referencing = links.where(col("table_name") == col("ref_table")).select(
        *TABLE, lit(True).alias("by_reference")
    )
    name = upper("field_name")
    suffix = col("suffix")
    stem = left(name, length(name) - length(suffix))
    nested_sets = (
        catalog.columns.withColumn(
            "suffix",
            coalesce(*(when(name.endswith(s.upper()), s) for s in bound_suffixes)),
        )
        .where(stem != "")
        .groupBy(*TABLE, stem.alias("stem"))
        .agg((F.min(suffix) != F.max(suffix)).alias("has_both"))
        .where("has_both")
        .select(*TABLE, lit(False).alias("by_reference"))
    )
    return (
        self_referencing.unionByName(nested_sets)
        .groupBy(*TABLE)
        .agg(
            bool_or("by_reference").alias("is_self_referencing"),
            bool_or(~col("by_reference")).alias("is_nested_set"),
        )
        .join(catalog.user_tables, TABLE)
    )


def find_polymorphic_links(catalog: Catalog) -> DataFrame:
    """Return each polymorphic reference column with the user tables named in its comment."""
    discriminators = catalog.columns.where(
        upper("field_name").endswith(POLYMORPHIC_SUFFIX)
    )
    targets = catalog.user_tables.select(
        "db_id", upper("table_name").alias("word"), col("table_name").alias("target")
    )
    user_discriminators = discriminators.join(catalog.user_tables, TABLE, "left_semi")
    column_key = [*TABLE, "field_name"]
    words = user_discriminators.select(
        *column_key, explode_outer(distinct_words("description")).alias("word")
    )
    return (
        salted_join(words, targets, ["db_id", "word"], "left", spread_by="table_name")
        .groupBy(*column_key)
        .agg(
            sorted_set("target").alias("targets"),
            (count("target") > 0).alias("is_resolved"),
        )
    )


def find_schema_components(catalog: Catalog) -> DataFrame:
    """Assign each user table to a connected component, labelled by its minimum table name."""
    labels = graphs.connected_components(
        get_table_links(catalog).toDF("graph", "src", "dst")
    )
    return _assign_table_groups(catalog, labels, "component", "component_size")


def detect_schema_communities(catalog: Catalog) -> DataFrame:
    """Assign each user table to a densely linked community and add its snapshot's ``modularity``.

    A community is labelled by its minimum table name. An isolated table forms its own community.
    """
    labels = find_communities(get_table_links(catalog).toDF("graph", "src", "dst"))
    scores = materialize(
        labels.select(col("graph").alias("db_id"), "modularity").distinct()
    )
    tables = materialize(
        _assign_table_groups(catalog, labels, "community", "community_size")
    )
    scored = lookup_join(tables, scores, ["db_id"], "left", spread_by="table_name")
    return scored.fillna(0.0, ["modularity"])


def compute_load_order(catalog: Catalog) -> DataFrame:
    """Assign each user table a ``load_level`` higher than the levels of all its parents.

    Tables in a foreign key cycle cannot be topologically sorted, so they share a ``load_group``.
    """
    reversed_links = get_table_links(catalog).select("db_id", "ref_table", "table_name")
    parent_child_edges = graphs.materialize_edges(reversed_links)
    components = graphs.strongly_connected_components(parent_child_edges)
    group_edges = (
        graphs.label_endpoints(parent_child_edges, components, "component")
        .withColumns(
            {
                endpoint: coalesce(f"{endpoint}_component", endpoint)
                for endpoint in ("src", "dst")
            }
        )
        .select("graph", "src", "dst")
        .where(col("src") != col("dst"))
    )
    levels = graphs.longest_path_levels(group_edges).toDF(
        "db_id", "load_group", "load_level"
    )
    return salted_join(
        _assign_table_groups(catalog, components, "load_group", "group_size"),
        levels,
        ["db_id", "load_group"],
        "left",
        spread_by="table_name",
        hot=find_hot_keys(components, ["graph", "component"]),
    ).select(
        *TABLE, "load_group", "group_size", or_zero("load_level").alias("load_level")
    )


def _assign_table_groups(
    catalog: Catalog, labels: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Return each user table's group and group size; an unlabelled table forms its own group."""
    members = labels.select("graph", "node", "component").toDF(*TABLE, group_col)
    sizes = members.groupBy("db_id", group_col).agg(count("*").alias(size_col))
    members_with_size = salted_join(
        members, sizes, ["db_id", group_col], spread_by="table_name"
    )
    return catalog.user_tables.join(members_with_size, TABLE, "left").select(
        *TABLE,
        coalesce(group_col, "table_name").alias(group_col),
        coalesce(size_col, lit(1)).alias(size_col),
    )
