"""Plans that group events, ids and grid cells into connected components."""

from pyspark.sql import DataFrame, SparkSession

from quakelake.models.offsets import fit_magnitude_offsets
from quakelake.operators import chains, identity, maps, neighbours, sequences
from quakelake.plans import sql
from quakelake.plans.common import events
from quakelake.scratch import materialize
from quakelake.sources.inputs import QUAKE_HISTORY

# Label each node with the smallest node in its connected component.
# Requires `links (a, b)` to contain every edge in both directions and a self-loop for each node.
_COMPONENTS_SQL = """
reached(node, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b),
components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)"""


def event_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event to its physical shock by linking the `ids` lists across networks."""
    return identity.resolve_shocks(QUAKE_HISTORY.read(spark, data_dir))


EVENT_IDENTITY_SQL = f"""
WITH RECURSIVE mentions AS (
    SELECT net || code AS a, unnest(list_append({sql.entries("ids")}, net || code)) AS b
    FROM quake_history),
links AS MATERIALIZED (
    FROM mentions UNION SELECT b, a FROM mentions UNION SELECT b, b FROM mentions),
{_COMPONENTS_SQL}
SELECT net, code, component AS shock_id, id_count,
    count(*) OVER (PARTITION BY component) AS stored_events
FROM (SELECT DISTINCT net, code FROM quake_history)
JOIN (SELECT *, count(*) OVER (PARTITION BY component) AS id_count FROM components)
    ON node = net || code
"""


def shock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each physical shock, with its magnitude on a common scale.

    Reports belong to the same shock if their `ids` link them, or if they come from different
    networks, are within 16 seconds and 100 km of each other, and are mutual best matches.
    """
    columns = ("updated", "time", "place", "mag", "ids", "geometry")
    reports = materialize(events(spark, data_dir, *columns))
    matches = identity.find_mutual_best_matches(neighbours.cross_network_pairs(reports))
    shocks = identity.resolve_shocks(QUAKE_HISTORY.read(spark, data_dir), matches)
    return identity.merge_reports(
        reports, shocks, materialize(fit_magnitude_offsets(reports))
    )


def earthquake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into sequences by transitively linking those within 6 hours and 10 km."""
    return sequences.find_sequences(events(spark, data_dir, "geometry", "time"))


EARTHQUAKE_SEQUENCES_SQL = f"""
WITH RECURSIVE used AS MATERIALIZED (
    SELECT net, code, t, lat, lon, row_number() OVER (ORDER BY t, net, code) AS node
    FROM {sql.LOCATED} WHERE t IS NOT NULL),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b FROM used p JOIN used q
        ON q.t BETWEEN p.t - 21600 AND p.t + 21600 AND {sql.km("p", "q")} <= 10),
{_COMPONENTS_SQL}
SELECT e.net, e.code, f.net AS first_net, f.code AS first_code,
    count(*) OVER (PARTITION BY component) AS events,
    max(e.t) OVER (PARTITION BY component) - f.t AS duration_s
FROM used e JOIN components USING (node) JOIN used f ON f.node = component
"""


def trigger_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each event's parent and the root of its trigger chain.

    The parent is the latest stronger event in the same area within the preceding week.
    """
    return chains.trace_chains(events(spark, data_dir, "area", "time", "mag"))


TRIGGER_CHAINS_SQL = f"""
WITH RECURSIVE used AS MATERIALIZED (
    SELECT net, code, area, t, mag FROM {sql.EVENTS}
    WHERE area IS NOT NULL AND t IS NOT NULL AND mag IS NOT NULL),
parents AS MATERIALIZED (
    SELECT e.net, e.code, p.net AS parent_net, p.code AS parent_code
    FROM used e LEFT JOIN used p
        ON p.area = e.area AND p.mag > e.mag AND p.t < e.t AND p.t >= e.t - 604800
    QUALIFY row_number() OVER (
        PARTITION BY e.net, e.code ORDER BY p.t DESC, p.mag DESC, p.net, p.code) = 1),
traced AS (
    SELECT *, net AS root_net, code AS root_code, 0 AS generation
    FROM parents WHERE parent_net IS NULL
    UNION ALL
    SELECT child.*, root_net, root_code, generation + 1
    FROM parents child JOIN traced
        ON child.parent_net = traced.net AND child.parent_code = traced.code)
FROM traced
"""


def density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent, dense quarter-degree grid cells into hotspots."""
    return maps.find_hotspots(events(spark, data_dir, "geometry"))


DENSITY_HOTSPOTS_SQL = f"""
WITH RECURSIVE busy AS MATERIALIZED (
    SELECT least(floor(4 * lat), 359)::INT AS cell_y,
        if(lon = 180, -720, floor(4 * lon))::INT AS cell_x, count(*) AS events,
        row_number() OVER (ORDER BY cell_y, cell_x) AS node
    FROM {sql.LOCATED} GROUP BY cell_y, cell_x HAVING events >= 5),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b FROM busy p JOIN busy q
        ON abs(p.cell_y - q.cell_y) <= 1 AND abs(p.cell_x - q.cell_x) IN (0, 1, 1439)),
{_COMPONENTS_SQL}
SELECT c.cell_y, c.cell_x, c.events, h.cell_y AS hotspot_y, h.cell_x AS hotspot_x,
    count(*) OVER (PARTITION BY component) AS hotspot_cells,
    (sum(c.events) OVER (PARTITION BY component))::BIGINT AS hotspot_events
FROM busy c JOIN components USING (node) JOIN busy h ON h.node = component
"""
