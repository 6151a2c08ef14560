"""Reference SQL in the DuckDB dialect, stating what each job returns.

Each constant is an independent, single-node statement of a job's result over
the tables registered as views under their own names (``shipment_feed``,
``port_registry``, ``shipment_ledger``, ``shipment_costs``). The tests run the
Spark job and the statement side by side and compare the rows. The statements
are deliberately plain: global windows, row-at-a-time regular expressions and
exact integer arithmetic, with no concern for scale.
"""

from __future__ import annotations

# Texts that count as missing, and the form of a readable date: both are stated here
# again, so that a mistake in the jobs' own constants shows up in the comparison.
_TOKENS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
  '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""
_DATE = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    "(?:[T ]([0-1][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:[.]([0-9]+))?)?)?"
    "(Z|[-+](?:[0-1][0-9]|2[0-3]):[0-5][0-9])?$"
)
_DAY_US = 86_400_000_000


def _missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({_TOKENS}))"


def _norm(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _instant(col: str) -> str:
    """Microseconds since the epoch of a date text, or NULL, by regular-expression groups."""
    p = _DATE

    def group(i: int) -> str:
        return f"regexp_extract({col}, '{p}', {i})"

    def part(i: int) -> str:
        return f"COALESCE(TRY_CAST(NULLIF({group(i)}, '') AS BIGINT), 0)"

    zone = group(6)
    zone_s = f"(TRY_CAST(substr({zone}, 2, 2) AS BIGINT) * 3600 + TRY_CAST(substr({zone}, 5, 2) AS BIGINT) * 60)"
    offset = f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 WHEN substr({zone}, 1, 1) = '-' THEN -{zone_s} ELSE {zone_s} END)"
    return (
        f"(CASE WHEN regexp_matches({col}, '{p}') THEN "
        f"date_diff('day', DATE '1970-01-01', TRY_CAST(substr({col}, 1, 10) AS DATE)) * {_DAY_US} "
        f"+ ({part(2)} * 3600 + {part(3)} * 60 + {part(4)} - {offset}) * 1000000 "
        f"+ TRY_CAST(rpad(substr({group(5)}, 1, 6), 6, '0') AS BIGINT) END)"
    )


def _lead(dep: str = "departure_date", arr: str = "arrival_date") -> str:
    return f"({_instant(arr)} - {_instant(dep)})"


def _round_ratio(num: str, den: str, digits: int) -> str:
    """num / den rounded half away from zero, both exact integers, as DOUBLE; NULL when den is 0."""
    m = 10**digits
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * CAST("
        f"(abs(CAST({num} AS HUGEINT)) * {2 * m} + abs(CAST({den} AS HUGEINT))) // (abs(CAST({den} AS HUGEINT)) * 2)"
        f" AS DOUBLE) / {m}.0 END)"
    )


def _mean(total: str, n: str, digits: int, unit: int = 1) -> str:
    """Exact mean of n values whose integral sum (in units) is total, rounded half away from zero."""
    return f"(CASE WHEN {n} > 0 THEN {_round_ratio(total, f'CAST({n} AS HUGEINT) * {unit}', digits)} END)"


def _money_mean(col: str, digits: int) -> str:
    return _mean(f"CAST(sum({col}) * 100 AS HUGEINT)", f"count({col})", digits, 100)


def _lead_mean(col: str, digits: int) -> str:
    return _mean(f"CAST(sum({col}) AS HUGEINT)", f"count({col})", digits, _DAY_US)


_FEED = f"""feed AS (
  SELECT seq, {_norm('Shipment_ID')} AS Shipment_ID, {_norm('Origin_Port')} AS Origin_Port,
         {_norm('Destination_Port')} AS Destination_Port, {_norm('Date')} AS Date,
         {_norm('Predicted_ETA_Date')} AS Predicted_ETA_Date
  FROM shipment_feed),
complete AS (
  SELECT * FROM feed
  WHERE Origin_Port IS NOT NULL AND Destination_Port IS NOT NULL AND Date IS NOT NULL
    AND Predicted_ETA_Date IS NOT NULL)"""

_PORTS = """mentions AS (
  SELECT Origin_Port AS port_name, 0 AS role_rank, seq FROM complete
  UNION ALL SELECT Destination_Port, 1, seq FROM complete),
firsts AS (
  SELECT port_name, role_rank, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY port_name ORDER BY role_rank, seq) AS rn FROM mentions)
  WHERE rn = 1),
ports AS (
  SELECT CAST(row_number() OVER (ORDER BY role_rank, seq) AS BIGINT) AS port_id, port_name FROM firsts)"""

_SHIPMENTS = """shipments AS (
  SELECT CAST(row_number() OVER (ORDER BY c.seq) AS BIGINT) AS shipment_id, c.seq,
         c.Shipment_ID AS tracking_number, o.port_id AS origin_port_id, d.port_id AS dest_port_id,
         o.port_name AS origin_port, d.port_name AS destination_port,
         c.Date AS departure_date, c.Predicted_ETA_Date AS arrival_date
  FROM complete c JOIN ports o ON c.Origin_Port = o.port_name JOIN ports d ON c.Destination_Port = d.port_name)"""

_ROUTE = "o.port_name || ' ➔ ' || d.port_name"

_ORIGIN_ROWS = f"""joined AS (
  SELECT p.port_name AS Origin_Port, p.country, s.customer_name,
         {_lead('s.departure_date', 's.arrival_date')} AS lead,
         c.freight_cost + c.custom_fee + c.inland_transport AS total
  FROM shipment_ledger s
  JOIN port_registry p ON s.origin_port_id = p.port_id
  JOIN shipment_costs c ON s.shipment_id = c.shipment_id)"""

# Source feed, normalised: the fields by name, missing-value tokens as NULL.
READ_FEED_SQL = f"WITH {_FEED} SELECT seq, Shipment_ID, Origin_Port, Destination_Port, Date, Predicted_ETA_Date FROM feed"

# Complete feed lines.
DROP_INCOMPLETE_SQL = (
    f"WITH {_FEED} SELECT seq, Shipment_ID, Origin_Port, Destination_Port, Date, Predicted_ETA_Date FROM complete"
)

# Port mentions of complete lines, origins and destinations stacked.
PORT_MENTIONS_SQL = f"""WITH {_FEED}
SELECT seq, 'origin' AS role, Origin_Port AS port_name FROM complete
UNION ALL SELECT seq, 'destination', Destination_Port FROM complete"""

# Distinct exact port names of complete lines.
DISTINCT_PORTS_SQL = f"""WITH {_FEED}
SELECT DISTINCT port_name FROM (SELECT Origin_Port AS port_name FROM complete
                                UNION ALL SELECT Destination_Port FROM complete)"""

# Port dimension numbered by first mention, origins before destinations.
BUILD_PORTS_SQL = f"WITH {_FEED}, {_PORTS} SELECT port_id, port_name FROM ports"

# Dense shipment ids of complete lines in seq order.
ASSIGN_IDS_SQL = f"WITH {_FEED} SELECT seq, CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS shipment_id FROM complete"

# Port ids of both names of each complete line.
RESOLVE_PORTS_SQL = f"WITH {_FEED}, {_PORTS}, {_SHIPMENTS} SELECT seq, origin_port_id, dest_port_id FROM shipments"

# The shipment fact built from the feed.
BUILD_SHIPMENTS_SQL = f"""WITH {_FEED}, {_PORTS}, {_SHIPMENTS}
SELECT shipment_id, tracking_number, origin_port_id, dest_port_id, departure_date, arrival_date FROM shipments"""

# Tracking numbers of complete lines as text.
AS_TEXT_SQL = f"WITH {_FEED} SELECT seq, Shipment_ID AS tracking_number FROM complete"


def _profile_row(field: str, dated: bool) -> str:
    bad = (
        f"count(*) FILTER (WHERE NOT {_missing(field)} AND {_instant(field)} IS NULL)"
        if dated
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{field}' AS field, count(*) AS lines, count(*) FILTER (WHERE {_missing(field)}) AS missing, "
        f"{bad} AS unparseable FROM shipment_feed"
    )


# Missing and unparseable counts of the five feed fields.
FEED_QUALITY_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_row(f, f in ("Date", "Predicted_ETA_Date"))
    for f in ("Shipment_ID", "Origin_Port", "Destination_Port", "Date", "Predicted_ETA_Date")
)

# Destination counts of complete lines.
FEED_DESTINATION_COUNTS_SQL = (
    f"WITH {_FEED} SELECT Destination_Port, count(*) AS Inbound_Shipments FROM complete GROUP BY Destination_Port"
)

# Top ten destinations of complete lines.
FEED_BUSIEST_DESTINATIONS_SQL = (
    f"{FEED_DESTINATION_COUNTS_SQL} ORDER BY Inbound_Shipments DESC NULLS LAST, Destination_Port LIMIT 10"
)

# Route label counts of complete lines.
FEED_ROUTE_COUNTS_SQL = f"""WITH {_FEED}
SELECT Origin_Port || ' ➔ ' || Destination_Port AS Route, count(*) AS Total_Shipments FROM complete GROUP BY Route"""

# Top ten route labels of complete lines.
FEED_TOP_ROUTES_SQL = f"{FEED_ROUTE_COUNTS_SQL} ORDER BY Total_Shipments DESC NULLS LAST, Route LIMIT 10"

# Lines and mean absolute lead days per origin of complete lines.
FEED_ORIGIN_LEAD_TIMES_SQL = f"""WITH {_FEED},
r AS (SELECT Origin_Port, abs({_lead('Date', 'Predicted_ETA_Date')}) AS lead FROM complete)
SELECT Origin_Port, count(*) AS Total_Shipments, {_lead_mean('lead', 1)} AS Avg_Lead_Time_Days
FROM r GROUP BY Origin_Port"""

# Tracking numbers on two or more complete lines.
DUPLICATE_TRACKING_NUMBERS_SQL = f"""WITH {_FEED}
SELECT Shipment_ID AS tracking_number, count(*) AS lines FROM complete
WHERE Shipment_ID IS NOT NULL GROUP BY Shipment_ID HAVING count(*) >= 2"""

# Incomplete lines and the missing required fields.
QUARANTINE_FEED_SQL = f"""WITH {_FEED}
SELECT seq, list_filter([CASE WHEN Origin_Port IS NULL THEN 'origin' END,
                         CASE WHEN Destination_Port IS NULL THEN 'destination' END,
                         CASE WHEN Date IS NULL THEN 'departure' END,
                         CASE WHEN Predicted_ETA_Date IS NULL THEN 'arrival' END], lambda x: x IS NOT NULL) AS reasons
FROM feed
WHERE Origin_Port IS NULL OR Destination_Port IS NULL OR Date IS NULL OR Predicted_ETA_Date IS NULL"""

# Registry ports plus the feed's new names after the largest id.
UPSERT_PORTS_SQL = f"""WITH {_FEED}, {_PORTS.split(',' + chr(10) + 'ports AS')[0]},
fresh AS (SELECT f.* FROM firsts f WHERE f.port_name NOT IN (SELECT port_name FROM port_registry))
SELECT port_id, port_name FROM port_registry
UNION ALL
SELECT CAST((SELECT coalesce(max(port_id), 0) FROM port_registry)
            + row_number() OVER (ORDER BY role_rank, seq) AS BIGINT), port_name FROM fresh"""

# Shipments stored by a full refresh.
LOAD_WAREHOUSE_SQL = BUILD_SHIPMENTS_SQL

# Stored shipments with port names: what any split into an initial and an incremental load must give.
INCREMENTAL_FEED_LOAD_SQL = f"""WITH {_FEED}, {_PORTS}, {_SHIPMENTS}
SELECT shipment_id, seq, tracking_number, origin_port, destination_port, departure_date, arrival_date FROM shipments"""

# Stored shipments of the continuous load.
STREAM_FEED_LOAD_SQL = f"""WITH {_FEED}, {_PORTS}, {_SHIPMENTS}
SELECT seq, tracking_number, origin_port, destination_port, departure_date, arrival_date FROM shipments"""


def _ranked(body: str, report: str, label: str, shipments: str, value: str, order: str, k: int = 10) -> str:
    return f"""SELECT '{report}' AS report, CAST(rank AS INTEGER) AS rank, label, shipments, value FROM (
  SELECT {label} AS label, CAST({shipments} AS BIGINT) AS shipments, CAST({value} AS DOUBLE) AS value,
         row_number() OVER (ORDER BY {order} DESC NULLS LAST, {label}) AS rank
  FROM ({body})) WHERE rank <= {k}"""


# The three feed reports that synthetic costs cannot change.
FEED_REPORTS_SQL = f"""WITH {_FEED}
{_ranked(FEED_ORIGIN_LEAD_TIMES_SQL.replace('WITH ', 'WITH ', 1), 'origin_time', 'Origin_Port', 'Total_Shipments', 'Avg_Lead_Time_Days', 'Avg_Lead_Time_Days').replace(f'WITH {_FEED},', 'WITH')}
UNION ALL
{_ranked(FEED_DESTINATION_COUNTS_SQL.replace(f'WITH {_FEED} ', ''), 'destination_density', 'Destination_Port', 'Inbound_Shipments', 'NULL', 'Inbound_Shipments')}
UNION ALL
{_ranked(FEED_ROUTE_COUNTS_SQL.replace(f'WITH {_FEED}' + chr(10), ''), 'popular_routes', 'Route', 'Total_Shipments', 'NULL', 'Total_Shipments')}"""

# Per-row lead days.
LEAD_TIME_SQL = f"SELECT shipment_id, CAST({_lead()} AS DOUBLE) / {_DAY_US}.0 AS lead_days FROM shipment_ledger"

# Per-row absolute lead days.
ABS_LEAD_TIME_SQL = f"SELECT shipment_id, CAST(abs({_lead()}) AS DOUBLE) / {_DAY_US}.0 AS abs_lead_days FROM shipment_ledger"

# Total of each cost row.
TOTAL_COST_SQL = (
    "SELECT cost_id, CAST(freight_cost + custom_fee + inland_transport AS DECIMAL(14,2)) AS total_cost FROM shipment_costs"
)

# Mean freight cost at 0, 1 and 2 decimals.
ROUNDED_MEAN_SQL = "\nUNION ALL ".join(
    f"SELECT {d} AS digits, {_money_mean('freight_cost', d)} AS mean_freight FROM shipment_costs" for d in (0, 1, 2)
)

_ROUTED = """shipment_ledger s JOIN port_registry o ON s.origin_port_id = o.port_id
  JOIN port_registry d ON s.dest_port_id = d.port_id"""

# Route label of shipments with both ports known.
ROUTE_LABEL_SQL = f"SELECT s.shipment_id, {_ROUTE} AS Route FROM {_ROUTED}"

# Origin names of shipments.
WITH_ORIGIN_SQL = (
    "SELECT s.shipment_id, p.port_name AS Origin_Port FROM shipment_ledger s JOIN port_registry p ON s.origin_port_id = p.port_id"
)

# Destination names of shipments.
WITH_DESTINATION_SQL = (
    "SELECT s.shipment_id, p.port_name AS Destination_Port FROM shipment_ledger s "
    "JOIN port_registry p ON s.dest_port_id = p.port_id"
)

# Both port names of shipments.
WITH_ROUTE_PORTS_SQL = f"SELECT s.shipment_id, o.port_name AS Origin_Port, d.port_name AS Destination_Port FROM {_ROUTED}"

# Cost rows of known shipments.
WITH_COSTS_SQL = """SELECT c.cost_id, c.shipment_id, c.freight_cost, c.custom_fee, c.inland_transport
FROM shipment_costs c JOIN shipment_ledger s ON c.shipment_id = s.shipment_id"""

# Per origin: joined rows, mean absolute lead days (1 decimal), mean total cost (0 decimals).
ORIGIN_KPIS_SQL = f"""WITH {_ORIGIN_ROWS}, r AS (SELECT Origin_Port, abs(lead) AS lead, total FROM joined)
SELECT Origin_Port, count(*) AS Total_Shipments, {_lead_mean('lead', 1)} AS Avg_Lead_Time_Days,
       {_money_mean('total', 0)} AS Avg_Total_Cost_USD
FROM r GROUP BY Origin_Port"""

# Per origin: joined rows, mean signed lead days and mean total cost (2 decimals).
ORIGIN_KPIS_SIGNED_SQL = f"""WITH {_ORIGIN_ROWS}
SELECT Origin_Port, count(*) AS Total_Shipments, {_lead_mean('lead', 2)} AS Avg_Lead_Time_Days,
       {_money_mean('total', 2)} AS Avg_Total_Cost_USD
FROM joined GROUP BY Origin_Port"""

# Origin KPIs with more than zero shipments.
FILTER_BY_VOLUME_SQL = f"SELECT * FROM ({ORIGIN_KPIS_SQL}) WHERE Total_Shipments > 0"

# Report 1.
TOP_COST_ORIGINS_SQL = f"""SELECT Origin_Port, Total_Shipments, Avg_Total_Cost_USD FROM ({ORIGIN_KPIS_SQL})
ORDER BY Avg_Total_Cost_USD DESC NULLS LAST, Origin_Port LIMIT 10"""

# Report 2.
SLOWEST_ORIGINS_SQL = f"""SELECT Origin_Port, Total_Shipments, Avg_Lead_Time_Days FROM ({ORIGIN_KPIS_SQL})
ORDER BY Avg_Lead_Time_Days DESC NULLS LAST, Origin_Port LIMIT 10"""

# Inbound shipments per destination name.
DESTINATION_COUNTS_SQL = f"""SELECT Destination_Port, count(shipment_id) AS Inbound_Shipments FROM ({WITH_DESTINATION_SQL})
GROUP BY Destination_Port"""

# Report 3.
BUSIEST_DESTINATIONS_SQL = f"{DESTINATION_COUNTS_SQL} ORDER BY Inbound_Shipments DESC NULLS LAST, Destination_Port LIMIT 10"

# Shipments per route label.
ROUTE_COUNTS_SQL = f"SELECT Route, count(shipment_id) AS Total_Shipments FROM ({ROUTE_LABEL_SQL}) GROUP BY Route"

# Report 4.
TOP_ROUTES_SQL = f"{ROUTE_COUNTS_SQL} ORDER BY Total_Shipments DESC NULLS LAST, Route LIMIT 10"

# Every origin, costliest first, with signed KPIs.
ORIGINS_BY_COST_SQL = f"SELECT * FROM ({ORIGIN_KPIS_SIGNED_SQL}) ORDER BY Avg_Total_Cost_USD DESC NULLS LAST, Origin_Port"

# Report 5.
COST_BREAKDOWN_SQL = f"""SELECT {_money_mean('freight_cost', 2)} AS Avg_Freight_Cost,
       {_money_mean('custom_fee', 2)} AS Avg_Customs_Fee,
       {_money_mean('inland_transport', 2)} AS Avg_Inland_Transport
FROM shipment_costs"""


def _cents(col: str) -> str:
    total = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    return f"(CASE WHEN {n} > 0 THEN sign({total}) * (abs({total}) * 200 + {n} * 100) // ({n} * 200) END)"


_SHARES = f"""q AS (SELECT {_cents('freight_cost')} AS f, {_cents('custom_fee')} AS c,
                       {_cents('inland_transport')} AS i FROM shipment_costs),
parts AS (SELECT 'Freight Cost' AS Component, f AS cents, f + c + i AS whole FROM q
          UNION ALL SELECT 'Customs Fee', c, f + c + i FROM q
          UNION ALL SELECT 'Inland Transport', i, f + c + i FROM q)"""

# Component means and shares of their sum.
COST_SHARES_SQL = f"""WITH {_SHARES}
SELECT Component, CAST(cents AS DOUBLE) / 100.0 AS Avg_Cost_USD, {_round_ratio('cents * 100', 'whole', 1)} AS Share_Pct
FROM parts"""

# Per origin: shipments, reversed and unparseable ones.
CHRONOLOGY_BY_ORIGIN_SQL = f"""WITH r AS (
  SELECT p.port_name AS Origin_Port, {_lead('s.departure_date', 's.arrival_date')} AS lead
  FROM shipment_ledger s JOIN port_registry p ON s.origin_port_id = p.port_id)
SELECT Origin_Port, count(*) AS shipments, count(*) FILTER (WHERE lead < 0) AS reversed,
       count(*) FILTER (WHERE lead IS NULL) AS unparseable
FROM r GROUP BY Origin_Port"""

# Ten routes with the longest mean absolute lead time.
SLOWEST_ROUTES_SQL = f"""WITH r AS (
  SELECT {_ROUTE} AS Route, abs({_lead('s.departure_date', 's.arrival_date')}) AS lead FROM {_ROUTED})
SELECT Route, count(*) AS shipments, {_lead_mean('lead', 1)} AS Avg_Lead_Time_Days FROM r GROUP BY Route
ORDER BY Avg_Lead_Time_Days DESC NULLS LAST, Route LIMIT 10"""

# Signed KPIs per country of the origin port.
COUNTRY_ORIGIN_KPIS_SQL = f"""WITH {_ORIGIN_ROWS}
SELECT country, count(*) AS Total_Shipments, {_lead_mean('lead', 2)} AS Avg_Lead_Time_Days,
       {_money_mean('total', 2)} AS Avg_Total_Cost_USD
FROM joined GROUP BY country"""

# Per customer name: cost rows and mean total cost.
CUSTOMER_COST_SUMMARY_SQL = f"""WITH j AS (
  SELECT s.customer_name, c.freight_cost + c.custom_fee + c.inland_transport AS total
  FROM shipment_ledger s JOIN shipment_costs c ON s.shipment_id = c.shipment_id)
SELECT customer_name, count(*) AS Total_Shipments, {_money_mean('total', 2)} AS Avg_Total_Cost_USD
FROM j GROUP BY customer_name"""


def _pk(table: str, key: str) -> str:
    return (
        f"(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key}) "
        f"WHERE {key} IS NULL OR n > 1)"
    )


def _nulls(table: str, col: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"


def _fk(table: str, col: str, parent: str, key: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))"


_INTEGRITY = [
    ("ports", "primary_key", _pk("port_registry", "port_id")),
    ("ports", "not_null_port_name", _nulls("port_registry", "port_name")),
    ("ports", "not_null_country", _nulls("port_registry", "country")),
    ("shipments", "primary_key", _pk("shipment_ledger", "shipment_id")),
    ("shipments", "fk_origin_port", _fk("shipment_ledger", "origin_port_id", "port_registry", "port_id")),
    ("shipments", "fk_dest_port", _fk("shipment_ledger", "dest_port_id", "port_registry", "port_id")),
    ("costs", "primary_key", _pk("shipment_costs", "cost_id")),
    ("costs", "fk_shipment", _fk("shipment_costs", "shipment_id", "shipment_ledger", "shipment_id")),
]

# Violations of each declared constraint.
CHECK_INTEGRITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS constraint_name, {q} AS violations" for t, c, q in _INTEGRITY
)

# Chronology label of each shipment.
CHECK_CHRONOLOGY_SQL = f"""SELECT shipment_id, CASE WHEN lead IS NULL THEN 'unparseable' WHEN lead < 0 THEN 'reversed'
  ELSE 'ok' END AS chronology FROM (SELECT shipment_id, {_lead()} AS lead FROM shipment_ledger)"""

_AUDIT_EXTRA = [
    (
        "ports",
        "unique_port_name",
        "(SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (SELECT port_name, count(*) AS n FROM port_registry "
        "WHERE port_name IS NOT NULL GROUP BY port_name) WHERE n > 1)",
    ),
    ("shipments", "chronology_reversed", f"(SELECT count(*) FROM shipment_ledger WHERE {_lead()} < 0)"),
    ("shipments", "chronology_unparseable", f"(SELECT count(*) FROM shipment_ledger WHERE {_lead()} IS NULL)"),
]

# All audit checks.
AUDIT_WAREHOUSE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS check_name, {q} AS violations" for t, c, q in _INTEGRITY + _AUDIT_EXTRA
)

# Cost rows of no stored shipment.
ORPHAN_COSTS_SQL = """SELECT cost_id, shipment_id,
  CASE WHEN shipment_id IS NULL THEN 'null_shipment' ELSE 'unknown_shipment' END AS reason
FROM shipment_costs c
WHERE shipment_id IS NULL OR NOT EXISTS (SELECT 1 FROM shipment_ledger s WHERE s.shipment_id = c.shipment_id)"""

# Shipments with several cost rows, and repeats of identical amounts.
REPEATED_COST_ROWS_SQL = """SELECT shipment_id, count(*) AS Cost_Rows,
  count(DISTINCT (freight_cost, custom_fee, inland_transport)) AS Distinct_Amounts,
  count(*) - count(DISTINCT (freight_cost, custom_fee, inland_transport)) AS Repeated_Rows
FROM shipment_costs WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) >= 2"""

_TABLE_COUNTS = """SELECT 'ports' AS table_name, count(*) AS rows FROM port_registry
UNION ALL SELECT 'shipments', count(*) FROM shipment_ledger
UNION ALL SELECT 'costs', count(*) FROM shipment_costs"""

# Row counts of existing standalone tables.
ENSURE_WAREHOUSE_SQL = _TABLE_COUNTS

# Row counts after appending every table into an empty warehouse.
LOAD_TABLE_SQL = _TABLE_COUNTS

_REPORTS = f"""kpis AS ({ORIGIN_KPIS_SQL}),
dest AS ({DESTINATION_COUNTS_SQL}),
routes AS ({ROUTE_COUNTS_SQL}),
{_SHARES}"""

# Rows of each written report.
WRITE_REPORTS_SQL = f"""WITH {_REPORTS}
SELECT 'origin_cost' AS report, CAST(least(10, (SELECT count(*) FROM kpis)) AS BIGINT) AS rows
UNION ALL SELECT 'origin_time', least(10, (SELECT count(*) FROM kpis))
UNION ALL SELECT 'destination_density', least(10, (SELECT count(*) FROM dest))
UNION ALL SELECT 'popular_routes', least(10, (SELECT count(*) FROM routes))
UNION ALL SELECT 'cost_breakdown', 3"""


def _report(body: str, report: str, label: str, shipments: str, value: str, order: str) -> str:
    return f"""SELECT '{report}' AS report, CAST(rank AS INTEGER) AS rank, label, shipments, value,
       CAST(NULL AS DOUBLE) AS share_pct FROM (
  SELECT {label} AS label, CAST({shipments} AS BIGINT) AS shipments, CAST({value} AS DOUBLE) AS value,
         row_number() OVER (ORDER BY {order} DESC NULLS LAST, {label}) AS rank FROM {body}) WHERE rank <= 10"""


# The five dashboard reports stacked.
WAREHOUSE_REPORTS_SQL = f"""WITH {_REPORTS}
{_report('kpis', 'origin_cost', 'Origin_Port', 'Total_Shipments', 'Avg_Total_Cost_USD', 'Avg_Total_Cost_USD')}
UNION ALL
{_report('kpis', 'origin_time', 'Origin_Port', 'Total_Shipments', 'Avg_Lead_Time_Days', 'Avg_Lead_Time_Days')}
UNION ALL
{_report('dest', 'destination_density', 'Destination_Port', 'Inbound_Shipments', 'NULL', 'Inbound_Shipments')}
UNION ALL
{_report('routes', 'popular_routes', 'Route', 'Total_Shipments', 'NULL', 'Total_Shipments')}
UNION ALL
SELECT 'cost_breakdown', CAST(CASE Component WHEN 'Freight Cost' THEN 1 WHEN 'Customs Fee' THEN 2 ELSE 3 END AS INTEGER),
       Component, CAST(NULL AS BIGINT), CAST(cents AS DOUBLE) / 100.0, {_round_ratio('cents * 100', 'whole', 1)}
FROM parts"""

# The standalone origin report: every origin, costliest first.
STANDALONE_ORIGIN_REPORT_SQL = ORIGINS_BY_COST_SQL

# Running results equal the batch results over the whole table.
STREAM_ORIGIN_LEAD_TIMES_SQL = FEED_ORIGIN_LEAD_TIMES_SQL
STREAM_DESTINATION_COUNTS_SQL = FEED_DESTINATION_COUNTS_SQL
STREAM_ROUTE_COUNTS_SQL = FEED_ROUTE_COUNTS_SQL
STREAM_COST_BREAKDOWN_SQL = COST_BREAKDOWN_SQL

# TEU volume per route label of complete lines.
ROUTE_TEU_VOLUME_SQL = f"""WITH feed AS (
  SELECT {_norm('Origin_Port')} AS Origin_Port, {_norm('Destination_Port')} AS Destination_Port,
         {_norm('Date')} AS Date, {_norm('Predicted_ETA_Date')} AS Predicted_ETA_Date, {_norm('TEU')} AS TEU
  FROM shipment_feed),
complete AS (SELECT * FROM feed WHERE Origin_Port IS NOT NULL AND Destination_Port IS NOT NULL
             AND Date IS NOT NULL AND Predicted_ETA_Date IS NOT NULL),
r AS (SELECT Origin_Port || ' ➔ ' || Destination_Port AS Route,
             CASE WHEN regexp_matches(TEU, '^[0-9]+([.][0-9]+)?$') THEN CAST(TEU AS DECIMAL(38,12)) END AS teu
      FROM complete)
SELECT Route, count(*) AS Total_Shipments, count(teu) AS TEU_Lines, CAST(coalesce(sum(teu), 0) AS DOUBLE) AS Total_TEU
FROM r GROUP BY Route"""

# Lead times per carrier of complete lines.
CARRIER_LEAD_TIMES_SQL = f"""WITH feed AS (
  SELECT {_norm('Origin_Port')} AS Origin_Port, {_norm('Destination_Port')} AS Destination_Port,
         {_norm('Date')} AS Date, {_norm('Predicted_ETA_Date')} AS Predicted_ETA_Date, {_norm('Carrier')} AS Carrier
  FROM shipment_feed),
complete AS (SELECT * FROM feed WHERE Origin_Port IS NOT NULL AND Destination_Port IS NOT NULL
             AND Date IS NOT NULL AND Predicted_ETA_Date IS NOT NULL),
r AS (SELECT Carrier, {_lead('Date', 'Predicted_ETA_Date')} AS lead FROM complete),
a AS (SELECT Carrier, abs(lead) AS alead, lead FROM r)
SELECT Carrier, count(*) AS Total_Shipments, {_lead_mean('alead', 1)} AS Avg_Lead_Time_Days,
       count(*) FILTER (WHERE lead < 0) AS Early_Arrivals
FROM a GROUP BY Carrier"""

# Per departure month as written, complete lines that landed after their predicted arrival.
LATE_LINES_BY_MONTH_SQL = f"""WITH feed AS (
  SELECT {_norm('Origin_Port')} AS Origin_Port, {_norm('Destination_Port')} AS Destination_Port,
         {_norm('Date')} AS Date, {_norm('Predicted_ETA_Date')} AS Predicted_ETA_Date, received_at
  FROM shipment_feed),
complete AS (SELECT * FROM feed WHERE Origin_Port IS NOT NULL AND Destination_Port IS NOT NULL
             AND Date IS NOT NULL AND Predicted_ETA_Date IS NOT NULL),
r AS (SELECT CASE WHEN {_instant('Date')} IS NOT NULL THEN substr(Date, 1, 7) END AS Departure_Month,
             {_instant('Predicted_ETA_Date')} AS eta, epoch_us(received_at) AS landed FROM complete),
d AS (SELECT Departure_Month, eta, CASE WHEN landed - eta > 0 THEN landed - eta END AS late FROM r)
SELECT Departure_Month, count(*) AS Total_Shipments, count(eta) AS Dated_Arrivals, count(late) AS Late_Lines,
       {_round_ratio('count(late) * 100', 'count(eta)', 1)} AS Late_Pct, {_lead_mean('late', 1)} AS Avg_Days_Late
FROM d GROUP BY Departure_Month"""

# Latest reported arrival of each line, and the lines' dates in microseconds.
_ARRIVALS = f"""notices AS (
  SELECT feed_seq AS seq, epoch_us(arrived_at) AS arrival FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_seq ORDER BY notice_id DESC) AS rn
    FROM arrival_notices WHERE arrived_at IS NOT NULL AND feed_seq IS NOT NULL)
  WHERE rn = 1),
dated AS (
  SELECT c.*, {_instant('Date')} AS departure, {_instant('Predicted_ETA_Date')} AS promise, n.arrival
  FROM complete c LEFT JOIN notices n USING (seq))"""


def _day(micros: str) -> str:
    return f"CAST(floor(CAST({micros} AS DECIMAL(38, 0)) / {_DAY_US}) AS INTEGER)"


# Promised and actual lead times per origin of complete lines.
DELIVERY_VS_PROMISE_SQL = f"""WITH {_FEED}, {_ARRIVALS},
r AS (SELECT Origin_Port, arrival AS told,
             CASE WHEN departure IS NOT NULL AND promise IS NOT NULL THEN arrival END AS arrival, departure, promise FROM dated),
d AS (SELECT *, abs(arrival - departure) AS actual, CASE WHEN arrival IS NOT NULL THEN abs(promise - departure) END AS promised FROM r)
SELECT Origin_Port, count(*) AS Total_Shipments, count(told) AS Delivered_Shipments,
       {_lead_mean('actual', 1)} AS Avg_Actual_Lead_Days, {_lead_mean('promised', 1)} AS Avg_Promised_Lead_Days,
       count(*) FILTER (WHERE {_day('arrival')} > {_day('promise')}) AS Late_Shipments
FROM d GROUP BY Origin_Port"""

# The seven days with the most predicted arrivals, by comparing each day of arrivals with all others of its port.
INBOUND_PEAKS_SQL = f"""WITH {_FEED},
d AS (SELECT Destination_Port, {_day(_instant('Predicted_ETA_Date'))} AS day, count(*) AS n
      FROM complete WHERE {_instant('Predicted_ETA_Date')} IS NOT NULL GROUP BY ALL),
w AS (SELECT a.Destination_Port, a.day, CAST(sum(b.n) AS BIGINT) AS n FROM d a
      JOIN d b ON a.Destination_Port = b.Destination_Port AND b.day BETWEEN a.day AND a.day + 6 GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY Destination_Port ORDER BY n DESC, day) AS rn FROM w)
SELECT Destination_Port, (SELECT CAST(sum(n) AS BIGINT) FROM d WHERE d.Destination_Port = best.Destination_Port) AS Inbound_Shipments,
       n AS Peak_Shipments, DATE '1970-01-01' + day AS Peak_Start
FROM best WHERE rn = 1"""

# Shipments under way, counted anew on every day with a change.
INBOUND_AFLOAT_SQL = f"""WITH {_FEED}, {_ARRIVALS},
used AS (SELECT Destination_Port, {_day('departure')} AS first, {_day('COALESCE(arrival, promise)')} AS last FROM dated),
trips AS (SELECT * FROM used WHERE last > first),
days AS (SELECT Destination_Port, first AS day FROM trips UNION SELECT Destination_Port, last FROM trips)
SELECT d.Destination_Port, DATE '1970-01-01' + d.day AS day, count(*) FILTER (WHERE first = day) AS departed,
       count(*) FILTER (WHERE last = day) AS arrived, count(*) FILTER (WHERE first <= day AND day < last) AS afloat
FROM days d JOIN trips t ON d.Destination_Port = t.Destination_Port GROUP BY ALL"""

# What each row breaks that leaves a repaired warehouse.
REPAIR_WAREHOUSE_SQL = """WITH broken AS (
  SELECT shipment_id, 'fk_origin_port' AS c FROM shipment_ledger
  WHERE origin_port_id IS NOT NULL AND origin_port_id NOT IN (SELECT port_id FROM port_registry)
  UNION ALL SELECT shipment_id, 'fk_dest_port' FROM shipment_ledger
  WHERE dest_port_id IS NOT NULL AND dest_port_id NOT IN (SELECT port_id FROM port_registry))
SELECT 'shipments' AS table_name, shipment_id AS row_id, c AS constraint_name FROM broken
UNION ALL SELECT 'costs', cost_id, 'fk_shipment' FROM shipment_costs
WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (
  SELECT shipment_id FROM shipment_ledger WHERE shipment_id NOT IN (SELECT shipment_id FROM broken))"""

# The origin report over real costs: invoices joined to complete lines.
_INVOICED = f"""pairs AS (
  SELECT c.*, i.freight_cost, i.custom_fee, i.inland_transport, abs({_lead('Date', 'Predicted_ETA_Date')}) AS lead,
         i.freight_cost + i.custom_fee + i.inland_transport AS total
  FROM complete c JOIN freight_invoices i ON c.seq = i.feed_seq),
origins AS (
  SELECT Origin_Port, count(*) AS Total_Shipments, {_lead_mean('lead', 1)} AS Avg_Lead_Time_Days,
         {_money_mean('total', 0)} AS Avg_Total_Cost_USD
  FROM pairs GROUP BY Origin_Port)"""
STREAM_WAREHOUSE_SQL = f"WITH {_FEED}, {_INVOICED} SELECT * FROM origins"

# All rows of the five reports over real costs.
INCREMENTAL_REPORTS_SQL = f"""WITH {_FEED}, {_INVOICED}
SELECT 'origin_cost' AS report, Origin_Port AS label, Total_Shipments AS shipments, Avg_Total_Cost_USD AS value FROM origins
UNION ALL SELECT 'origin_time', Origin_Port, Total_Shipments, Avg_Lead_Time_Days FROM origins
UNION ALL SELECT 'destination_density', Destination_Port, count(*), NULL FROM complete GROUP BY Destination_Port
UNION ALL SELECT 'popular_routes', Origin_Port || ' ➔ ' || Destination_Port, count(*), NULL FROM complete GROUP BY ALL
UNION ALL SELECT 'cost_breakdown', 'Freight Cost', NULL, {_money_mean('freight_cost', 2)} FROM pairs
UNION ALL SELECT 'cost_breakdown', 'Customs Fee', NULL, {_money_mean('custom_fee', 2)} FROM pairs
UNION ALL SELECT 'cost_breakdown', 'Inland Transport', NULL, {_money_mean('inland_transport', 2)} FROM pairs"""

# Shipments promised before the last landing time and not reported as arrived under any of their lines.
STREAM_OVERDUE_SHIPMENTS_SQL = f"""WITH whole AS (
  SELECT *, {_norm('Shipment_ID')} AS tracking_number, {_instant('Predicted_ETA_Date')} AS promise FROM shipment_feed
  WHERE NOT ({' OR '.join(_missing(f) for f in ('Origin_Port', 'Destination_Port', 'Date', 'Predicted_ETA_Date'))})),
told AS (SELECT DISTINCT feed_seq FROM arrival_notices WHERE arrived_at IS NOT NULL AND feed_seq IS NOT NULL),
trips AS (SELECT min(w.seq) AS seq, tracking_number, promise, count(t.feed_seq) AS notices
          FROM whole w LEFT JOIN told t ON w.seq = t.feed_seq
          GROUP BY Shipment_ID, Date, Origin_Port, Destination_Port, Predicted_ETA_Date, Carrier, TEU, Customer_Name, Status, Notes,
                   tracking_number, promise)
SELECT seq, tracking_number, CAST((SELECT epoch_us(max(received_at)) FROM shipment_feed) - promise AS BIGINT) // {_DAY_US} AS days_overdue
FROM trips WHERE notices = 0 AND promise < (SELECT epoch_us(max(received_at)) FROM shipment_feed)"""

REFERENCE_SQL: dict[str, str] = {
    "read_feed": READ_FEED_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "port_mentions": PORT_MENTIONS_SQL,
    "distinct_ports": DISTINCT_PORTS_SQL,
    "build_ports": BUILD_PORTS_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "resolve_ports": RESOLVE_PORTS_SQL,
    "build_shipments": BUILD_SHIPMENTS_SQL,
    "as_text": AS_TEXT_SQL,
    "feed_quality_profile": FEED_QUALITY_PROFILE_SQL,
    "feed_busiest_destinations": FEED_BUSIEST_DESTINATIONS_SQL,
    "feed_top_routes": FEED_TOP_ROUTES_SQL,
    "feed_origin_lead_times": FEED_ORIGIN_LEAD_TIMES_SQL,
    "duplicate_tracking_numbers": DUPLICATE_TRACKING_NUMBERS_SQL,
    "quarantine_feed": QUARANTINE_FEED_SQL,
    "upsert_ports": UPSERT_PORTS_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
    "feed_reports": FEED_REPORTS_SQL,
    "incremental_feed_load": INCREMENTAL_FEED_LOAD_SQL,
    "lead_time": LEAD_TIME_SQL,
    "abs_lead_time": ABS_LEAD_TIME_SQL,
    "total_cost": TOTAL_COST_SQL,
    "rounded_mean": ROUNDED_MEAN_SQL,
    "route_label": ROUTE_LABEL_SQL,
    "with_origin": WITH_ORIGIN_SQL,
    "with_destination": WITH_DESTINATION_SQL,
    "with_route_ports": WITH_ROUTE_PORTS_SQL,
    "with_costs": WITH_COSTS_SQL,
    "origin_kpis": ORIGIN_KPIS_SQL,
    "origin_kpis_signed": ORIGIN_KPIS_SIGNED_SQL,
    "filter_by_volume": FILTER_BY_VOLUME_SQL,
    "top_cost_origins": TOP_COST_ORIGINS_SQL,
    "slowest_origins": SLOWEST_ORIGINS_SQL,
    "destination_counts": DESTINATION_COUNTS_SQL,
    "busiest_destinations": BUSIEST_DESTINATIONS_SQL,
    "route_counts": ROUTE_COUNTS_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "origins_by_cost": ORIGINS_BY_COST_SQL,
    "cost_breakdown": COST_BREAKDOWN_SQL,
    "cost_shares": COST_SHARES_SQL,
    "chronology_by_origin": CHRONOLOGY_BY_ORIGIN_SQL,
    "slowest_routes": SLOWEST_ROUTES_SQL,
    "country_origin_kpis": COUNTRY_ORIGIN_KPIS_SQL,
    "customer_cost_summary": CUSTOMER_COST_SUMMARY_SQL,
    "check_integrity": CHECK_INTEGRITY_SQL,
    "check_chronology": CHECK_CHRONOLOGY_SQL,
    "audit_warehouse": AUDIT_WAREHOUSE_SQL,
    "orphan_costs": ORPHAN_COSTS_SQL,
    "repeated_cost_rows": REPEATED_COST_ROWS_SQL,
    "ensure_warehouse": ENSURE_WAREHOUSE_SQL,
    "load_table": LOAD_TABLE_SQL,
    "write_reports": WRITE_REPORTS_SQL,
    "warehouse_reports": WAREHOUSE_REPORTS_SQL,
    "standalone_origin_report": STANDALONE_ORIGIN_REPORT_SQL,
    "route_teu_volume": ROUTE_TEU_VOLUME_SQL,
    "carrier_lead_times": CARRIER_LEAD_TIMES_SQL,
    "late_lines_by_month": LATE_LINES_BY_MONTH_SQL,
}
