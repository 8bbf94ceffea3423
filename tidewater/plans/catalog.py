"""Catalog jobs: lookups, bulk edits and crosswalk graph analysis.

Lookups accept many requests at once and are joins; edits take a DataFrame of
changes and return the whole table after the change, written to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.clean import translate_key
from tidewater.operators import graph
from tidewater.operators.keys import number_new_keys
from tidewater.plans.store import Warehouse
from tidewater.sources.raw import data_version, read_table


def best_key_per_name(registry: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Per key name, the active key with the lowest source system id (then key id)."""
    best = (registry.filter("is_active").groupBy("key_name")
            .agg(F.min(F.struct("source_system_id", "key_id")).alias("_b"))
            .select("key_name", F.col("_b.key_id").alias("key_id"),
                    F.col("_b.source_system_id").alias("source_system_id")))
    if names is not None:
        best = best.join(names.select("key_name").distinct(), "key_name", "left_semi")
    return best


def pipelines_for_sources(pipelines: DataFrame, source_ids: list[int],
                          include_inactive: bool = False) -> DataFrame:
    """Pipelines fed by the given source systems, ordered by pipeline code."""
    out = pipelines.filter(F.col("source_system_id").isin(*source_ids))
    if not include_inactive:
        out = out.filter("is_active")
    return (out.select("pipeline_id", "source_system_id", "pipeline_code", "pipeline_name",
                       "ingestion_pattern", "schedule_expression", "sla_minutes", "is_active")
            .orderBy("pipeline_code"))


def rules_matching_tables(rules: DataFrame, tables: DataFrame, include_inactive: bool = False,
                          wildcards: bool = False) -> DataFrame:
    """Quality rules per requested table: exact name match, wildcard rules on request.

    Ordered per table by severity text descending, then rule code.
    """
    if not include_inactive:
        rules = rules.filter("is_active")
    req = tables.select(F.col("table_name").alias("requested_table"))
    exact = req.join(rules, F.col("requested_table") == F.col("target_table"))
    if wildcards:
        pattern = F.regexp_replace(F.col("target_table"), r"\*", "%")
        wild = req.join(rules.filter(F.col("target_table").contains("*")),
                        F.col("requested_table").like(pattern))
        exact = exact.unionByName(wild).dropDuplicates(["requested_table", "rule_id"])
    return (exact.select("requested_table", "rule_id", "rule_code", "target_column",
                         "rule_expression", "severity", "is_active")
            .orderBy("requested_table", F.col("severity").desc(), "rule_code"))


def contracts_in_force(contracts: DataFrame, pipelines: DataFrame,
                       code: str | None = None) -> DataFrame:
    """Contracts with status ACTIVE (dates ignored) per pipeline, newest version first."""
    p = pipelines.select("pipeline_id", "pipeline_code")
    if code is not None:
        p = p.filter(F.col("pipeline_code") == code)
    return (contracts.filter(F.col("contract_status") == "ACTIVE").join(p, "pipeline_id")
            .select("pipeline_code", "contract_id", "contract_version", "schema_definition",
                    "delivery_sla_minutes", "freshness_sla_minutes", "volume_expectation",
                    "breaking_change_policy", "effective_date", "expiration_date")
            .orderBy("pipeline_code", F.col("contract_version").desc()))


def catalog_deactivate(target: DataFrame, requests: DataFrame, keys: list[str], now: str,
                       flag: str = "is_active", inactive_value=False) -> DataFrame:
    """Deactivate rows matching a request's natural key; unknown keys change nothing."""
    hit = requests.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = target.join(hit, keys, "left")
    out = []
    for c in target.columns:
        if c == flag:
            out.append(F.when(F.col("_hit"), F.lit(inactive_value)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.when(F.col("_hit"), F.lit(now).cast("timestamp_ntz"))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def catalog_upsert(target: DataFrame, changes: DataFrame, key: list[str], id_col: str,
                   defaults: dict, now: str, materialise,
                   parents: list[tuple[str, DataFrame, str]] = ()):
    """Upsert changes on a natural key; returns (new table, rejected changes).

    A matched row takes every attribute from the change, omitted ones at
    their ``defaults``, keeps its id and creation time and gets updated_at =
    ``now``. New keys get ids from the current maximum + 1 in ascending key
    order. Changes whose parent (column, parent table, parent key) is unknown
    or inactive are returned as rejects.
    """
    now_ts = F.lit(now).cast("timestamp_ntz")
    rejects = changes.limit(0)
    for col, parent, pkey in parents:
        ok = parent.filter("is_active").select(F.col(pkey).alias(col)).distinct()
        rejects = rejects.unionByName(changes.join(ok, col, "left_anti"))
        changes = changes.join(ok, col, "left_semi")
    attrs = [c for c in target.columns if c not in (id_col, "created_at", "updated_at")]
    filled = changes.select(*[
        (F.col(c) if c in changes.columns else F.lit(defaults.get(c))).cast(
            target.schema[c].dataType).alias(c) for c in attrs])
    current = target.select(*key, id_col, "created_at")
    matched = filled.join(current, key, "inner").select(
        id_col, *attrs, "created_at", now_ts.alias("updated_at"))
    fresh = filled.join(current.select(*key), key, "left_anti")
    base = target.agg(F.max(id_col)).first()[0] or 0
    ordered = fresh.withColumn("_order_key", F.struct(*key))
    numbered = number_new_keys(ordered, "_order_key", id_col, base, materialise,
                               int(target.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    numbered = numbered.select(id_col, *attrs, now_ts.alias("created_at"),
                               now_ts.alias("updated_at"))
    untouched = target.join(filled.select(*key), key, "left_anti")
    result = untouched.select(*target.columns).unionByName(
        matched.select(*target.columns)).unionByName(numbered.select(*target.columns))
    return result, rejects


def _named_parent(changes: DataFrame, name: str, parents: DataFrame, column: str) -> DataFrame:
    """Add ``column``: the id that ``parents`` (name, id; one row a name) has for the text in ``name``."""
    return changes.join(parents.toDF(name, column), name, "left")


def upsert_newest_changes(target: DataFrame, changes: DataFrame, key: list[str], parents: dict[str, str],
                          id_col: str, defaults: dict, now: str, materialise) -> tuple[DataFrame, DataFrame]:
    """Upsert changes numbered by ``change_id``; returns (new table, all changes with their outcome).

    ``parents`` maps each column with a looked-up parent id to the text column
    that named the parent. A change without one of them is REJECTED, and
    ``missing_parent`` lists the texts that weren't found. Of several changes for
    one key the greatest ``change_id`` counts, the others are SUPERSEDED; it is
    UPDATED if the table already had the key, else INSERTED.
    """
    missing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.coalesce(F.col(name), F.lit(""))) for c, name in parents.items()]))
    changes = changes.withColumn("missing_parent", missing)
    found = changes.filter(F.size("missing_parent") == 0)
    newest = found.groupBy(*key).agg(F.max("change_id").alias("_newest"))
    had = target.select(*key).distinct().withColumn("_had", F.lit(True))
    outcome = (F.when(F.size("missing_parent") > 0, "REJECTED").when(F.col("change_id") < F.col("_newest"), "SUPERSEDED")
               .when(F.col("_had"), "UPDATED").otherwise("INSERTED"))
    outcomes = materialise(changes.join(newest, key, "left").join(had, key, "left").withColumn("outcome", outcome)
                           .drop("_newest", "_had"), "outcomes")
    winners = outcomes.filter("outcome in ('UPDATED', 'INSERTED')").dropDuplicates(key)
    result, _ = catalog_upsert(target, winners, key, id_col, defaults, now, materialise)
    return result, outcomes


def upsert_contracts(contracts: DataFrame, pipelines: DataFrame, changes: DataFrame, now: str,
                     materialise) -> tuple[DataFrame, DataFrame]:
    """Upsert data contracts whose changes name their pipeline by ``pipeline_code``.

    The parent is the active pipeline with exactly that code, the lowest id if several.
    """
    active = pipelines.filter("is_active").groupBy("pipeline_code").agg(F.min("pipeline_id"))
    return upsert_newest_changes(
        contracts, _named_parent(changes, "pipeline_code", active, "pipeline_id"), ["pipeline_id", "contract_version"],
        {"pipeline_id": "pipeline_code"}, "contract_id", {"contract_status": "DRAFT"}, now, materialise)


def upsert_crosswalk(crosswalk: DataFrame, registry: DataFrame, changes: DataFrame, now: str,
                     materialise) -> tuple[DataFrame, DataFrame]:
    """Upsert crosswalk edges whose changes name both ends (``from_key_name``, ``to_key_name``)."""
    names = best_key_per_name(registry).select("key_name", "key_id")
    for end in ("from", "to"):
        changes = _named_parent(changes, f"{end}_key_name", names, f"{end}_key_id")
    return upsert_newest_changes(
        crosswalk, changes, ["from_key_id", "to_key_id"], {f"{end}_key_id": f"{end}_key_name" for end in ("from", "to")},
        "crosswalk_id", {"bidirectional": False, "is_active": True}, now, materialise)


# ---------------------------------------------------------------- lookup jobs
def resolve_key_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every registered key name resolved to its preferred active key."""
    registry = read_table(spark, raw_dir, "key_registry")
    return best_key_per_name(registry, registry.select("key_name"))


def feeds_for_sources(spark: SparkSession, raw_dir: str, source_ids=(5, 6),
                      include_inactive: bool = False) -> DataFrame:
    """Pipelines fed by the given source systems (by default the transaction and market feeds)."""
    return pipelines_for_sources(read_table(spark, raw_dir, "pipelines"), list(source_ids),
                                 include_inactive)


def rules_for_tables(spark: SparkSession, raw_dir: str,
                     tables=("silver.security", "silver.position_transaction", "silver.asset"),
                     include_inactive: bool = False, wildcards: bool = False) -> DataFrame:
    """Quality rules that apply to the given silver tables."""
    requested = spark.createDataFrame([(t,) for t in tables], "table_name string")
    return rules_matching_tables(read_table(spark, raw_dir, "quality_rules"), requested,
                                 include_inactive, wildcards)


def active_contracts(spark: SparkSession, raw_dir: str, code: str | None = None) -> DataFrame:
    """Active data contracts per pipeline, newest version first."""
    return contracts_in_force(read_table(spark, raw_dir, "data_contracts"),
                              read_table(spark, raw_dir, "pipelines"), code)


# ----------------------------------------------------------------- crosswalk
def key_paths(spark: SparkSession, raw_dir: str, max_hops: int = 5) -> DataFrame:
    """Every walk of up to ``max_hops`` edges from each key name, as a path of names."""
    return graph.walks(read_table(spark, raw_dir, "key_registry"),
                       read_table(spark, raw_dir, "key_crosswalk"), max_hops)


def key_paths_between(spark: SparkSession, raw_dir: str, max_hops: int = 5) -> DataFrame:
    """All simple paths of up to ``max_hops`` edges between pairs of active keys."""
    return graph.simple_paths(read_table(spark, raw_dir, "key_registry"),
                              read_table(spark, raw_dir, "key_crosswalk"), max_hops)


def crosswalk_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected families of registry keys through active crosswalk edges."""
    registry = read_table(spark, raw_dir, "key_registry")
    edges = graph.active_edges(read_table(spark, raw_dir, "key_crosswalk"), registry)
    wh = Warehouse.for_run(spark, "crosswalk_components", data_version(spark, raw_dir))
    if wh.has_table("components"):
        return wh.read("components")
    labels = graph.connected_components(
        registry.select("key_id").distinct(), edges,
        lambda df, r: wh.write(df, f"work/labels_{r}"))
    return wh.write(labels, "components")


def crosswalk_cycles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Directed cycles of the active crosswalk graph."""
    registry = read_table(spark, raw_dir, "key_registry")
    edges = graph.active_edges(read_table(spark, raw_dir, "key_crosswalk"), registry)
    wh = Warehouse.for_run(spark, "crosswalk_cycles", data_version(spark, raw_dir))
    if wh.has_table("cycles"):
        return wh.read("cycles")
    vertices = registry.select("key_id").distinct().count()
    cycles = graph.directed_cycles(edges, lambda df, name: wh.write(df, f"work/{name}"),
                                   max(1, vertices))
    return wh.write(cycles.select("cycle_key_ids", F.col("cycle_length").cast("int")), "cycles")


def prefix_rules(registry: DataFrame, crosswalk: DataFrame, key_names: list[str]) -> DataFrame:
    """(key_name, from prefix, to prefix) from active REPLACE rules out of the named keys."""
    pattern = r"^REPLACE\(from_value,\s*'([^']*)',\s*'([^']*)'\)$"
    return (crosswalk.filter("is_active")
            .filter(F.col("transformation_rule").rlike(pattern))
            .join(registry.filter(F.col("key_name").isin(*key_names))
                  .select(F.col("key_id").alias("from_key_id"), "key_name"), "from_key_id")
            .groupBy("key_name")
            .agg(F.min(F.struct(
                "crosswalk_id",
                F.regexp_extract("transformation_rule", pattern, 1).alias("strip"),
                F.regexp_extract("transformation_rule", pattern, 2).alias("add"))).alias("_r"))
            .select("key_name", F.col("_r.strip").alias("strip"), F.col("_r.add").alias("add")))


def crosswalk_translate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Translate the transaction feed's parent references with crosswalk prefix rules.

    The rules are catalog metadata with at most one row per translated
    column, so they are read once on the driver and become literal column
    expressions; every transaction row is then translated in one projection,
    exactly as the transaction conform step translates it.
    """
    columns = {"portfolio_id": ("src_stm_portfolio_id", "portfolio_enterprise_key"),
               "entity_id": ("src_stm_entity_id", "entity_enterprise_key"),
               "security_id": ("src_stm_security_id", "security_enterprise_key")}
    rules = {r["key_name"]: (r["strip"], r["add"]) for r in prefix_rules(
        read_table(spark, raw_dir, "key_registry"), read_table(spark, raw_dir, "key_crosswalk"),
        [v[0] for v in columns.values()]).collect()}
    txn = read_table(spark, raw_dir, "txn_raw")
    out = [F.col("_record_id")]
    for raw_col, (key_name, out_col) in columns.items():
        if key_name in rules:
            out.append(translate_key(raw_col, *rules[key_name]).alias(out_col))
        else:
            out.append(F.lit(None).cast("string").alias(out_col))
    return txn.select(*out)


# Independent SQL (DuckDB dialect) stating what the catalog lookups return, used to test them.
RESOLVE_KEY_NAMES_SQL = """
SELECT key_name, key_id, source_system_id FROM (
  SELECT *, row_number() OVER (PARTITION BY key_name ORDER BY source_system_id, key_id) AS rn
  FROM key_registry WHERE is_active)
WHERE rn = 1
"""

FEEDS_FOR_SOURCES_SQL = """
SELECT pipeline_id, source_system_id, pipeline_code, pipeline_name, ingestion_pattern,
       schedule_expression, sla_minutes, is_active
FROM pipelines WHERE source_system_id IN (5, 6) AND is_active
ORDER BY pipeline_code
"""

RULES_FOR_TABLES_SQL = """
SELECT t.requested_table, r.rule_id, r.rule_code, r.target_column, r.rule_expression,
       r.severity, r.is_active
FROM (VALUES ('silver.security'), ('silver.position_transaction'), ('silver.asset'))
     AS t(requested_table)
JOIN quality_rules r ON r.target_table = t.requested_table AND r.is_active
ORDER BY t.requested_table, r.severity DESC, r.rule_code
"""

ACTIVE_CONTRACTS_SQL = """
SELECT p.pipeline_code, c.contract_id, c.contract_version, c.schema_definition,
       c.delivery_sla_minutes, c.freshness_sla_minutes, c.volume_expectation,
       c.breaking_change_policy, c.effective_date, c.expiration_date
FROM data_contracts c JOIN pipelines p ON p.pipeline_id = c.pipeline_id
WHERE c.contract_status = 'ACTIVE'
ORDER BY p.pipeline_code, c.contract_version DESC
"""

KEY_PATHS_SQL = """
WITH RECURSIVE e AS (
  SELECT c.from_key_id, c.to_key_id, t.key_name AS to_name
  FROM key_crosswalk c
  JOIN key_registry f ON f.key_id = c.from_key_id
  JOIN key_registry t ON t.key_id = c.to_key_id
  WHERE c.is_active),
w(source_key_name, path, last, hop) AS (
  SELECT f.key_name, f.key_name || ' → ' || e.to_name, e.to_key_id, 1
  FROM e JOIN key_registry f ON f.key_id = e.from_key_id
  UNION ALL
  SELECT w.source_key_name, w.path || ' → ' || e.to_name, e.to_key_id, w.hop + 1
  FROM w JOIN e ON e.from_key_id = w.last
  WHERE w.hop < 5)
SELECT source_key_name, path, hop FROM w
"""

CROSSWALK_TRANSLATE_SQL = """
WITH rules AS (
  SELECT k.key_name,
         arg_min(regexp_extract(c.transformation_rule,
                 '^REPLACE\\(from_value,\\s*''([^'']*)'',\\s*''([^'']*)''\\)$', 1), c.crosswalk_id) AS strip,
         arg_min(regexp_extract(c.transformation_rule,
                 '^REPLACE\\(from_value,\\s*''([^'']*)'',\\s*''([^'']*)''\\)$', 2), c.crosswalk_id) AS add
  FROM key_crosswalk c JOIN key_registry k ON k.key_id = c.from_key_id
  WHERE c.is_active
    AND regexp_full_match(c.transformation_rule,
                          'REPLACE\\(from_value,\\s*''([^'']*)'',\\s*''([^'']*)''\\)')
  GROUP BY k.key_name),
p AS (SELECT * FROM rules WHERE key_name = 'src_stm_portfolio_id'),
e AS (SELECT * FROM rules WHERE key_name = 'src_stm_entity_id'),
s AS (SELECT * FROM rules WHERE key_name = 'src_stm_security_id')
SELECT t._record_id,
       CASE WHEN starts_with(trim(t.portfolio_id), p.strip)
            THEN p.add || substr(trim(t.portfolio_id), length(p.strip) + 1) END
         AS portfolio_enterprise_key,
       CASE WHEN starts_with(trim(t.entity_id), e.strip)
            THEN e.add || substr(trim(t.entity_id), length(e.strip) + 1) END
         AS entity_enterprise_key,
       CASE WHEN starts_with(trim(t.security_id), s.strip)
            THEN s.add || substr(trim(t.security_id), length(s.strip) + 1) END
         AS security_enterprise_key
FROM txn_raw t LEFT JOIN p ON TRUE LEFT JOIN e ON TRUE LEFT JOIN s ON TRUE
"""


# ------------------------------------------------------- catalog edits, lookups
def catalog_delete(target: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Hard delete of the rows whose natural key is requested (pipeline steps)."""
    return target.join(keys.select(*key).distinct(), key, "left_anti")


def log_filter_decisions(log: DataFrame | None, decisions: DataFrame,
                         filters: DataFrame, filter_key: list[str]) -> DataFrame:
    """Append before/after states of filter decisions whose filter exists.

    Returns the decision log after the append; decisions for unknown filters
    are not logged.
    """
    known = decisions.join(filters.select(*filter_key).distinct(), filter_key, "left_semi")
    return known if log is None else log.unionByName(known.select(*log.columns))


def listed_tables(consumers: DataFrame) -> DataFrame:
    """One row per consumer and different table in its JSON list; other text lists none."""
    names = F.array_distinct(F.from_json("consuming_tables", "array<string>"))
    return consumers.withColumn("requested_table", F.explode(names))


def consumers_reading(consumers: DataFrame, tables: DataFrame,
                      include_inactive: bool = False) -> DataFrame:
    """Consumers whose table list contains a requested table, one row per pair.

    Membership is exact; ordered by criticality text descending, then name.
    """
    if not include_inactive:
        consumers = consumers.filter("is_active")
    return (listed_tables(consumers)
            .join(tables.select(F.col("table_name").alias("requested_table")).distinct(),
                  "requested_table")
            .orderBy(F.col("criticality").desc(), "consumer_name"))


def active_policies(policies: DataFrame, requests: DataFrame) -> DataFrame:
    """Active retention policy per requested (target_table, layer)."""
    return (policies.filter("is_active")
            .join(requests.select("target_table", "layer").distinct(), ["target_table", "layer"]))


def consumers_for_tables(spark: SparkSession, raw_dir: str,
                         tables=("gold.position_fact", "gold.security_dimension")) -> DataFrame:
    """Active consumers of the given tables."""
    requested = spark.createDataFrame([(t,) for t in tables], "table_name string")
    return (consumers_reading(read_table(spark, raw_dir, "consumers"), requested)
            .select("requested_table", "consumer_id", "consumer_name", "consumer_type", "owning_team",
                    "contact", "criticality", "notification_channel"))


def retention_for_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The active retention policies of every table that a pipeline step writes."""
    written = (read_table(spark, raw_dir, "ingestion_pipeline_steps").filter("output_reference is not null")
               .select(F.col("output_reference").alias("target_table"),
                       F.upper(F.substring_index("output_reference", ".", 1)).alias("layer")))
    return (active_policies(read_table(spark, raw_dir, "retention_policies"), written)
            .select("target_table", "layer", "policy_id", "retention_days", "archive_after_days",
                    "purge_after_days", "vacuum_strategy", "regulatory_basis", "owner"))
