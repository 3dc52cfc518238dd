"""From collected instance replies to scrape outcomes, settings documents and snapshot rows.

A scrape is the group of replies sharing (url_id, created). ``assemble_scrapes`` is the one
shuffle of the ingest path: it pivots a scrape's replies into one wide row, after which every
step (status, settings, profile, redaction, snapshot rows) is evaluated row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.jsonpaths import STRICT, is_json, marked_variant, repeated_keys
from fleetlens.functions.truthy import json_type

# Endpoints in the order the scraper reads them.
ENDPOINTS = ["ping", "monitoring", "datasources", "users", "settings", "design_doc", "forms"]
K = ["url_id", "created"]


def scrape_targets(urls: DataFrame) -> DataFrame:
    """Endpoints each enabled instance may be read from.

    Raises ValueError when the registry has no rows at all (a misconfigured hub), since an
    empty target list would silently skip every instance.
    """
    if urls.isEmpty():
        raise ValueError("the instance registry (urls) is empty")
    has_client = F.coalesce(F.length(F.col("dashboard_client_id")) > 0, F.lit(False))
    level = F.col("access_level")
    endpoints = F.array_compact(F.array(
        F.lit("ping"),
        F.lit("monitoring"),
        F.when(has_client, F.lit("datasources")),
        F.when(level > 1, F.lit("settings")),
        F.when(level > 1, F.lit("design_doc")),
        F.when(level > 1, F.lit("forms")),
        F.when(level > 2, F.lit("users")),
    ))
    return urls.where(F.col("enabled")).select(
        F.col("id").alias("url_id"), "url", F.explode(endpoints).alias("endpoint")
    )


def assemble_scrapes(responses: DataFrame) -> DataFrame:
    """One row per scrape with a reply struct (http_status, content_type, error, body) per endpoint.

    Replies equal in (url_id, created, endpoint) are copies, so a ``max`` per endpoint picks the
    reply and absorbs exact repeats in the same aggregate.
    """
    reply = F.struct("http_status", "content_type", "error", "body")
    return responses.groupBy(*K).agg(
        *[F.max(F.when(F.col("endpoint") == e, reply)).alias(e) for e in ENDPOINTS]
    )


def with_registry(scrapes: DataFrame, urls: DataFrame, how: str = "left") -> DataFrame:
    reg = urls.select(
        F.col("id").alias("url_id"), "url", "enabled", "access_level",
        F.coalesce(F.length("dashboard_client_id") > 0, F.lit(False)).alias("has_client"),
    )
    return scrapes.join(reg, "url_id", how)


JSON_REPLIES = ["monitoring", "datasources", "users", "settings", "design_doc", "forms"]


LISTS = ["users", "forms"]


def reply_rows(body: Column) -> Column:
    """The items of a reply's 'rows' array as array<variant>; NULL without such an array."""
    return F.transform(F.from_json(body, "rows array<string>", STRICT)["rows"], F.try_parse_json)


def parsed(reply: str) -> Column:
    """The parsed body of a reply (a column added by ``with_parsed_replies``)."""
    return F.col(f"{reply}_v")


def with_parsed_replies(scrapes: DataFrame) -> DataFrame:
    """Parse the JSON reply bodies: ``<endpoint>_valid`` tells whether a body is JSON, and
    ``<endpoint>_v`` is its VARIANT (NULL when it is not). Also adds the chosen settings document
    (text and parsed) and its body ``sv``.

    The users and forms replies grow with the instance, beyond what a VARIANT can hold, so they
    are arrays ``<endpoint>_rows`` with one VARIANT per row instead.
    """
    single = [e for e in JSON_REPLIES if e not in LISTS]
    with repeated_keys(scrapes.sparkSession):
        s = scrapes.select("*", *[marked_variant(F.col(f"{e}.body")).alias(f"{e}_m") for e in single],
                           *[is_json(F.col(f"{e}.body")).alias(f"{e}_valid") for e in LISTS])
        # A text that no VARIANT can hold, or that is not one value, is looked at again.
        s = s.select("*", *[F.coalesce(
            F.try_variant_get(f"{e}_m", "$[1]", "bigint") == F.xxhash64(f"{e}.body"), is_json(F.col(f"{e}.body"))).alias(f"{e}_valid")
            for e in single])
        s = s.select(
            "*", *[F.when(F.col(f"{e}_valid"), F.try_variant_get(f"{e}_m", "$[0]", "variant")).alias(f"{e}_v") for e in single],
            *[F.when(F.col(f"{e}_valid"), reply_rows(F.col(f"{e}.body"))).alias(f"{e}_rows") for e in LISTS])
    s = s.drop(*[f"{e}_m" for e in single])
    s = s.select("*", settings_doc_text().alias("settings_doc"))
    s = s.select("*", F.when(F.col("settings_doc") == F.col("settings.body"), parsed("settings"))
                 .when(F.col("settings_doc").isNotNull(), parsed("design_doc")).alias("doc_v"))
    return s.select("*", settings_body(F.col("doc_v")).alias("sv"))


def prepared_scrapes(responses: DataFrame, urls: DataFrame, how: str = "left") -> DataFrame:
    """Scrapes joined to the registry, with parsed replies, outcome and status."""
    return with_status(with_parsed_replies(with_registry(assemble_scrapes(responses), urls, how)))


def is_object_text(body: Column) -> Column:
    return F.regexp_extract(body, r"^\s*(.)", 1) == "{"


def settings_doc_text() -> Column:
    """The usable settings document: the settings reply when it is an object without an
    'error' key, else the design document when it parses, else NULL."""
    sv = parsed("settings")
    settings_ok = (
        sv.isNotNull()
        & is_object_text(F.col("settings.body"))
        & F.try_variant_get(sv, "$.error", "variant").isNull()
    )
    return F.when(settings_ok, F.col("settings.body")).when(parsed("design_doc").isNotNull(), F.col("design_doc.body"))


def settings_body(doc: Column) -> Column:
    """Settings body of a settings document (variant): 'app_settings' unless missing, null or
    false, else 'settings'; NULL when neither holds a value."""
    app = F.try_variant_get(doc, "$.app_settings", "variant")
    app_kind = json_type(app)
    use_app = app.isNotNull() & (app_kind != "VOID") & ~(
        (app_kind == "BOOLEAN") & ~F.coalesce(F.try_variant_get(app, "$", "boolean"), F.lit(False))
    )
    plain = F.try_variant_get(doc, "$.settings", "variant")
    chosen = F.when(use_app, app).otherwise(plain)
    return F.when(json_type(chosen) != "VOID", chosen)


def with_status(scrapes: DataFrame) -> DataFrame:
    """Add outcome ('ok', 'error', 'crash') and status text to scrapes with parsed replies.

    A failed ping is an error. A crash is the first failed step in scrape order. A step fails when
    its reply is missing or does not parse: monitoring (also with a status outside 2xx; an HTML
    page will do), data sources (for dashboard clients; also when not successful), users (access > 2),
    settings (access > 1, neither a settings nor a design document), forms (access > 1).
    """
    level = F.coalesce(F.col("access_level"), F.lit(0))
    mon_status = F.col("monitoring.http_status")
    mon_json = F.coalesce(F.lower(F.col("monitoring.content_type")).contains("json"), F.lit(False))
    ds = parsed("datasources")
    ds_success = F.try_variant_get(ds, "$.meta.success", "variant")
    ds_ok = (
        F.col("datasources").isNotNull() & ds.isNotNull()
        & (json_type(ds_success) == "BOOLEAN")
        & F.coalesce(F.try_variant_get(ds_success, "$", "boolean"), F.lit(False))
    )
    checks = [
        (F.col("monitoring").isNull(), F.lit("monitoring reply missing")),
        (~F.coalesce(mon_status.between(200, 299), F.lit(False)),
         F.concat(F.lit("monitoring replied "), F.coalesce(mon_status.cast("string"), F.lit("no status")))),
        (mon_json & ~F.col("monitoring_valid"),
         F.lit("monitoring reply is not valid JSON")),
        (F.col("has_client") & ~ds_ok, F.lit("data sources reply missing, invalid or unsuccessful")),
        ((level > 2) & ~F.col("users_valid"), F.lit("users reply missing or not valid JSON")),
        ((level > 1) & F.col("settings_doc").isNull(), F.lit("no usable settings or design document")),
        ((level > 1) & ~F.col("forms_valid"), F.lit("forms reply missing or not valid JSON")),
    ]
    crash = F.lit(None).cast("string")
    for cond, msg in reversed(checks):
        crash = F.when(F.coalesce(cond, F.lit(False)), msg).otherwise(crash)
    ping_error = F.col("ping.error")
    outcome = F.when(ping_error.isNotNull(), "error").when(crash.isNotNull(), "crash").otherwise("ok")
    status = (
        F.when(ping_error.isNotNull(), F.concat(F.lit("error: "), ping_error))
        .when(crash.isNotNull(), F.concat(F.lit("crash: "), crash))
        .otherwise(F.lit("ok"))
    )
    return scrapes.withColumns({"outcome": outcome, "status": status})


def scrape_status(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Outcome and status text of every collected scrape."""
    return prepared_scrapes(responses, urls).select(*K, "outcome", "status")


def resolve_settings(responses: DataFrame) -> DataFrame:
    """Each scrape's settings document (settings reply, else design document) and its body."""
    s = assemble_scrapes(responses).where(F.col("settings").isNotNull() | F.col("design_doc").isNotNull())
    return with_parsed_replies(s).select(*K, "settings_doc", F.to_json("sv").alias("settings"))


# Keys removed from a settings body before it is stored: bulky code that reports never read.
REDACTED_TOP = ["contact_summary"]
REDACTED_NESTED = {"purge": ["fn"], "tasks": ["rules"]}
SETTINGS_KEYS = ["settings", "app_settings"]


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _without(v: Column, keys: list[str]) -> Column:
    m = _as_map(v)
    return F.when(m.isNull(), v).otherwise(F.to_variant_object(F.map_filter(m, lambda k, _: ~k.isin(*keys))))


def _redact_body(body: Column) -> Column:
    m = _as_map(body)
    top = F.map_filter(m, lambda k, _: ~k.isin(*REDACTED_TOP))

    def nested(k: Column, v: Column) -> Column:
        out = v
        for key, drop in REDACTED_NESTED.items():
            out = F.when(k == key, _without(v, drop)).otherwise(out)
        return out

    return F.when(m.isNull(), body).otherwise(F.to_variant_object(F.transform_values(top, nested)))


def redact_document(doc_text: Column, doc_v: Column | None = None) -> Column:
    """Settings document text with purge.fn, tasks.rules and contact_summary removed from its
    body, under 'settings' and 'app_settings' alike. Idempotent; other keys are kept.

    ``doc_v`` is the already parsed document, when the caller has it."""
    m = _as_map(F.try_parse_json(doc_text) if doc_v is None else doc_v)
    red = F.transform_values(m, lambda k, v: F.when(k.isin(*SETTINGS_KEYS), _redact_body(v)).otherwise(v))
    return F.when(m.isNull(), doc_text).otherwise(F.to_json(F.to_variant_object(red)))


def redact_settings(resolved: DataFrame) -> DataFrame:
    """Redacted settings documents, one per resolved row."""
    with repeated_keys(resolved.sparkSession):
        return resolved.select(*K, redact_document(F.col("settings_doc")).alias("settings_doc"))


def snapshot_rows(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """The typed snapshot-log rows of each scrape of an enabled instance, without ids.

    A scrape that is not ok gives one 'error' row holding its status. An ok scrape gives a
    'monitoring' row (parsed JSON reply; none for HTML), a 'datasource' row (the data-source
    array, kept when empty) and, above access level 1, 'settings' (redacted document) and
    'analysis' (profile) rows. Profiles read the settings before redaction.
    """
    from fleetlens.operators.profile import analysis_document, profile_columns, with_profile

    s = prepared_scrapes(responses, urls, "inner").where(F.col("enabled"))
    level = F.col("access_level")
    s = s.withColumns({
        "users_rows": F.when(level > 2, F.col("users_rows")),
        # A valid reply that no VARIANT can hold is stored as it came.
        "monitoring_doc": F.when(F.col("monitoring_valid"), F.coalesce(F.to_json("monitoring_v"), "monitoring.body")),
        "has_forms": F.col("forms").isNotNull(),
        "ds_v": F.try_variant_get(parsed("datasources"), "$.data.datasources", "variant"),
    })
    p = with_profile(s)
    p = p.select(*profile_columns(), "outcome", "access_level", "settings_doc", "doc_v", "monitoring_doc", "ds_v")
    ok = F.col("outcome") == "ok"
    lvl = F.col("access_level") > 1
    docs = F.array(
        F.struct(F.lit("error").alias("doctype"),
                 F.when(~ok, F.to_json(F.struct(F.col("status").alias("status")))).alias("doc")),
        F.struct(F.lit("monitoring").alias("doctype"),
                 F.when(ok, F.col("monitoring_doc")).alias("doc")),
        F.struct(F.lit("datasource").alias("doctype"),
                 F.when(ok & F.col("ds_v").isNotNull() & (json_type(F.col("ds_v")) != "VOID"),
                        F.to_json("ds_v")).alias("doc")),
        F.struct(F.lit("settings").alias("doctype"),
                 F.when(ok & lvl, redact_document(F.col("settings_doc"), F.col("doc_v"))).alias("doc")),
        F.struct(F.lit("analysis").alias("doctype"), F.when(ok & lvl, analysis_document(p)).alias("doc")),
    )
    return p.select("url_id", "created", F.explode(docs).alias("d")).where(F.col("d.doc").isNotNull()).select(
        "url_id", F.col("d.doctype").alias("doctype"), "created", F.col("d.doc").alias("doc"))


def instance_scrape_health(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Per registered instance: how its scrapes have gone.

    Columns: url_id, url, partner_name, scrapes (collected), last_scrape and last_status (the
    latest scrape), last_ok (latest ok scrape, NULL if none) and failures_since_ok (scrapes
    after last_ok, or all scrapes when none was ok, whose outcome is not ok). Two aggregates
    over per-scrape outcomes; no window.
    """
    status = prepared_scrapes(responses, urls, "inner").select("url_id", "created", "outcome", "status")
    per_instance = status.groupBy("url_id").agg(
        F.count(F.lit(1)).alias("scrapes"),
        F.max(F.struct("created", "status")).alias("last"),
        F.max(F.when(F.col("outcome") == "ok", F.col("created"))).alias("last_ok"),
    )
    failures = status.join(per_instance.select("url_id", "last_ok"), "url_id").where(
        (F.col("outcome") != "ok") & (F.col("last_ok").isNull() | (F.col("created") > F.col("last_ok")))
    ).groupBy("url_id").agg(F.count(F.lit(1)).alias("failures_since_ok"))
    registry = urls.select(F.col("id").alias("url_id"), "url", "partner_name")
    return per_instance.join(failures, "url_id", "left").join(registry, "url_id").select(
        "url_id", "url", "partner_name", "scrapes",
        F.col("last.created").alias("last_scrape"), F.col("last.status").alias("last_status"),
        "last_ok", F.coalesce("failures_since_ok", F.lit(0)).cast("bigint").alias("failures_since_ok"),
    )
