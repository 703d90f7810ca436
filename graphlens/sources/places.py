"""The place hierarchy: metros -> countries -> continents as one graph.

Each kind keeps its own key space; keys are shifted into one id space with a
fixed offset per kind (metro 0, country 10^12, continent 2*10^12), and a key
outside ``[0, 10^12)`` fails the job instead of colliding with another kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlens.functions.ids import ID_SPAN, namespace_ids
from graphlens.graph import Graph, one_row_per_id

# Id offset of each vertex kind in the shared id space.
KIND_OFFSETS = {"metro": 0, "country": ID_SPAN, "continent": 2 * ID_SPAN}


def _keys_in_span(key: str, kind: str) -> Column:
    """True for every row; a key outside its range fails the job, even one that only counts rows."""
    return F.coalesce(namespace_ids(key, 0, what=f"{kind} id") >= 0, F.lit(True))


def load_vertices(table: DataFrame, key: str, kind: str, offset: int | None = None,
                  name: str = "name", population: str | None = None) -> DataFrame:
    """A vertex table of one kind: ``(id, kind, name, population)``, rows as stored."""
    offset = KIND_OFFSETS[kind] if offset is None else offset
    pop = F.col(population).cast("long") if population else F.lit(None).cast("long")
    return table.where(_keys_in_span(key, kind)).select(
        namespace_ids(key, offset, what=f"{kind} id").alias("id"),
        F.lit(kind).alias("kind"),
        F.col(name).cast("string").alias("name"),
        pop.alias("population"),
    )


@dataclass(frozen=True)
class LinkLoad:
    edges: DataFrame       # (src, dst, weight)
    quarantine: DataFrame  # (table_name, row) for links with a NULL end


def load_links(table: DataFrame, table_name: str, src_key: str, src_kind: str,
               dst_key: str, dst_kind: str, weight: int = 1) -> LinkLoad:
    """Link rows as weighted edges with namespaced ends; NULL ends are quarantined."""
    has_null = F.col(src_key).isNull() | F.col(dst_key).isNull()
    edges = table.where(~has_null).where(_keys_in_span(src_key, src_kind) & _keys_in_span(dst_key, dst_kind)).select(
        namespace_ids(src_key, KIND_OFFSETS[src_kind], what=f"{src_kind} id").alias("src"),
        namespace_ids(dst_key, KIND_OFFSETS[dst_kind], what=f"{dst_kind} id").alias("dst"),
        F.lit(weight).cast("long").alias("weight"),
    )
    quarantine = table.where(has_null).select(
        F.lit(table_name).alias("table_name"), F.to_json(F.struct(*table.columns)).alias("row"))
    return LinkLoad(edges, quarantine)


@dataclass(frozen=True)
class PlaceTables:
    metro: DataFrame
    country: DataFrame
    continent: DataFrame
    metro_country: DataFrame
    country_continent: DataFrame


@dataclass(frozen=True)
class PlaceGraph:
    graph: Graph
    quarantine: DataFrame


def _link_ends(edges: DataFrame, src_kind: str, dst_kind: str) -> DataFrame:
    return edges.select(F.col("src").alias("id"), F.lit(src_kind).alias("kind")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(dst_kind).alias("kind")))


def build_place_graph(t: PlaceTables, levels: int = 3) -> PlaceGraph:
    """Metros and countries (``levels=2``) or all three kinds (``levels=3``).

    One vertex per id, keeping the row with the smallest ``(name,
    population)``, NULL lowest.  Every link row with both ends becomes an
    edge of weight 1, repeats kept; link ends missing from their vertex table
    become vertices of their kind with NULL attributes.
    """
    mc = load_links(t.metro_country, "metro_country", "metro_id", "metro", "country_id", "country")
    parts = [
        load_vertices(t.metro, "metro_id", "metro", population="population"),
        load_vertices(t.country, "country_id", "country"),
    ]
    links = [(mc, "metro", "country")]
    if levels >= 3:
        cc = load_links(t.country_continent, "country_continent", "country_id", "country",
                        "continent_id", "continent")
        parts.append(load_vertices(t.continent, "continent_id", "continent"))
        links.append((cc, "country", "continent"))
    loaded = parts[0]
    for p in parts[1:]:
        loaded = loaded.unionByName(p)
    # kind is fixed by the id range, so it never decides which row is kept
    vertices = one_row_per_id(loaded.select("id", "name", "population", "kind")) \
        .select("id", "kind", "name", "population")
    edges = links[0][0].edges
    quarantine = links[0][0].quarantine
    for link, _, _ in links[1:]:
        edges = edges.unionByName(link.edges)
        quarantine = quarantine.unionByName(link.quarantine)
    ends = None
    for link, sk, dk in links:
        e = _link_ends(link.edges, sk, dk)
        ends = e if ends is None else ends.unionByName(e)
    missing = ends.distinct().join(vertices.select("id"), "id", "left_anti").select(
        "id", "kind", F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("population"))
    return PlaceGraph(Graph(vertices.unionByName(missing), edges), quarantine)


def validate_place_tables(t: PlaceTables) -> DataFrame:
    """Count the input problems the graph build repairs or quarantines.

    Rows ``(table_name, problem, n_rows)`` for problems that occur:
    ``repeated_id`` (vertex rows beyond the first per id), ``null_end`` (link
    rows with a NULL id), ``unknown_end`` (complete link rows with an end
    missing from its vertex table) and ``exact_repeat`` (rows equal in every
    column to an earlier row, NULL equal to NULL).
    """
    out = []
    vertex_tables = {"continent": (t.continent, "continent_id"), "country": (t.country, "country_id"),
                     "metro": (t.metro, "metro_id")}
    for name, (df, key) in vertex_tables.items():
        out.append(df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("n_rows"))
                   .select(F.lit(name).alias("table_name"), F.lit("repeated_id").alias("problem"), "n_rows"))
    links = {
        "metro_country": (t.metro_country, ("metro_id", t.metro, "metro_id"), ("country_id", t.country, "country_id")),
        "country_continent": (t.country_continent, ("country_id", t.country, "country_id"),
                              ("continent_id", t.continent, "continent_id")),
    }
    for name, (df, (a, ta, ka), (b, tb, kb)) in links.items():
        known_a = ta.select(F.col(ka).alias(a), F.lit(True).alias("_ka")).distinct()
        known_b = tb.select(F.col(kb).alias(b), F.lit(True).alias("_kb")).distinct()
        flagged = df.join(known_a, a, "left").join(known_b, b, "left")
        out.append(flagged.agg(
            F.count_if(F.col(a).isNull() | F.col(b).isNull()).alias("null_end"),
            F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()
                       & (F.col("_ka").isNull() | F.col("_kb").isNull())).alias("unknown_end"),
        ).select(F.lit(name).alias("table_name"),
                 F.explode(F.array(
                     F.struct(F.lit("null_end").alias("problem"), F.col("null_end").alias("n_rows")),
                     F.struct(F.lit("unknown_end").alias("problem"), F.col("unknown_end").alias("n_rows")),
                 )).alias("p")).select("table_name", "p.problem", "p.n_rows"))
    all_tables = {"continent": t.continent, "country": t.country, "metro": t.metro,
                  "metro_country": t.metro_country, "country_continent": t.country_continent}
    for name, df in all_tables.items():
        repeats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")) \
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_rows"))
        out.append(repeats.select(F.lit(name).alias("table_name"), F.lit("exact_repeat").alias("problem"), "n_rows"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result.where(F.col("n_rows") > 0).select("table_name", "problem", F.col("n_rows").cast("long"))
