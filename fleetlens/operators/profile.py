"""Configuration profile of every profiled scrape, computed row by row.

A profiled scrape is one whose outcome is ok on an instance with access level above 1. After
``assemble_scrapes`` has gathered a scrape's replies into one row, users, roles, permissions,
forms and transitions are evaluated with higher-order array and map functions inside that row,
so the profile needs no further shuffle or join, however many instances are profiled at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.truthy import is_string, truthy
from fleetlens.operators.scrapes import K, prepared_scrapes

TOMBSTONE_SUFFIX = "____tombstone"
CONTACT_FORM_PREFIX = "form:contact:"
DECLARATIVE_MARKER = "__esModule"


def vget(v: Column, path: str, dtype: str = "variant") -> Column:
    return F.try_variant_get(v, path, dtype)


def profiled_scrapes(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Profiled scrapes with their bodies parsed once.

    Columns: K, url, status, access_level, settings_doc (text), doc_v (settings document),
    sv (settings body), users_rows (of the users reply, NULL below access level 3), forms_rows, has_forms.
    """
    s = prepared_scrapes(responses, urls, "inner")
    s = s.where((F.col("outcome") == "ok") & (F.col("access_level") > 1))
    return s.select(
        *K, "url", "status", "access_level", "settings_doc", "doc_v", "sv",
        F.when(F.col("access_level") > 2, F.col("users_rows")).alias("users_rows"),
        "forms_rows",
        F.col("forms").isNotNull().alias("has_forms"),
    )


def live_users(users_rows: Column) -> Column:
    """array<struct<id string, roles array<string>>> of live users (a doc, not tombstoned)."""
    rows = F.coalesce(users_rows, F.array().cast("array<variant>"))
    live = F.filter(rows, lambda e: vget(e, "$.doc").isNotNull()
                    & ~F.coalesce(F.schema_of_variant(vget(e, "$.doc")) == "VOID", F.lit(False))
                    & ~truthy(vget(e, "$.doc.tombstone")))
    return F.transform(live, lambda e: F.struct(
        vget(e, "$.doc._id", "string").alias("id"),
        F.coalesce(vget(e, "$.doc.roles", "array<string>"), F.array().cast("array<string>")).alias("roles"),
    ))


def _holders(users: Column, roles: Column) -> Column:
    """Distinct non-null ids of users holding at least one of ``roles``."""
    holding = F.filter(users, lambda u: F.coalesce(F.arrays_overlap(u["roles"], roles), F.lit(False)))
    return F.size(F.array_distinct(F.array_compact(F.transform(holding, lambda u: u["id"])))).cast("bigint")


def permission_list(sv: Column) -> Column:
    """Configured permissions as array<struct<name, roles>>, from either shape.

    ``{permission: [roles]}`` or ``[{name, roles}]``; in the array a repeated name keeps its
    last entry.
    """
    pv = vget(sv, "$.permissions")
    as_obj = vget(pv, "$", "map<string,variant>")
    as_arr = vget(pv, "$", "array<variant>")
    empty_roles = F.array().cast("array<string>")
    from_obj = F.transform(F.map_entries(as_obj), lambda e: F.struct(
        e["key"].alias("name"), F.coalesce(vget(e["value"], "$", "array<string>"), empty_roles).alias("roles")))
    listed = F.transform(as_arr, lambda e: F.struct(
        vget(e, "$.name", "string").alias("name"),
        F.coalesce(vget(e, "$.roles", "array<string>"), empty_roles).alias("roles")))
    last_wins = F.filter(listed, lambda p, i: F.size(F.filter(
        F.slice(listed, i + 2, F.greatest(F.size(listed), F.lit(1))), lambda q: q["name"] == p["name"])) == 0)
    chosen = F.coalesce(from_obj, last_wins)
    return F.filter(chosen, lambda p: p["name"].isNotNull())


def _array_len(v: Column) -> Column:
    arr = vget(v, "$", "array<variant>")
    return F.when(arr.isNotNull(), F.size(arr)).cast("bigint")


def _key_count(v: Column) -> Column:
    m = vget(v, "$", "map<string,variant>")
    return F.when(m.isNotNull(), F.size(m)).cast("bigint")


def rev_number(text: Column) -> Column:
    """Leading integer of a revision 'N-hash'; 0 when missing or not numeric."""
    return F.coalesce(F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("bigint"), F.lit(0).cast("bigint"))


SIZE_METRICS = [
    "numberOfConfigurableHierarchyContactTypes", "dhisDataSourceCount", "numberOfTargets",
    "numberOfTaskSchedulesNonDeclarative", "countOfJsonReplications", "countOfJsonRegistrations",
    "countOfJsonPatient_reports", "countOfJsonSchedules", "countOfJsonForms", "countOfOutboundPushes",
]
COUNT_METRICS = ["numberOfUsers", "numberOfRoles", "numberOfOfflineUser"]
FLAG_METRICS = ["isDeclarativeConfig", "enabledPurging", "uhcEnabled"]
FORM_METRICS = ["numberOfContactForms", "numberOfAppForms"]
REV_METRICS = ["appSettingRevs", "formRevs"]


def with_profile(p: DataFrame) -> DataFrame:
    """Add every profile metric to ``profiled_scrapes`` rows (plus helper arrays).

    Two projections: the first derives the live users, offline roles, permission list and
    kept forms of each row; the second every metric from them. Few, wide projections keep
    plan analysis cheap for these large expressions.
    """
    sv = F.col("sv")
    form_rows = F.coalesce(F.col("forms_rows"), F.array().cast("array<variant>"))
    kept_forms = F.filter(form_rows, lambda e: ~F.coalesce(
        vget(e, "$.id", "string").endswith(TOMBSTONE_SUFFIX), F.lit(False)))
    p = p.select(
        "*",
        live_users(F.col("users_rows")).alias("live_users"),
        F.map_keys(F.map_filter(
            F.coalesce(vget(sv, "$.roles", "map<string,variant>"), F.create_map().cast("map<string,variant>")),
            lambda k, v: truthy(vget(v, "$.offline")))).alias("offline_roles"),
        permission_list(sv).alias("perm_list"),
        F.when(F.col("has_forms"), kept_forms).alias("kept_forms"),
    )
    users = F.col("live_users")
    kept = F.col("kept_forms")
    rules = vget(sv, "$.tasks.rules")
    contact_forms = F.size(F.filter(kept, lambda e: F.coalesce(
        vget(e, "$.id", "string").startswith(CONTACT_FORM_PREFIX), F.lit(False)))).cast("bigint")
    transitions = vget(sv, "$.transitions", "map<string,variant>")
    metrics = {
        "numberOfUsers": F.size(users).cast("bigint"),
        "numberOfRoles": F.size(F.array_distinct(F.array_compact(F.flatten(
            F.transform(users, lambda u: u["roles"]))))).cast("bigint"),
        "numberOfOfflineUser": _holders(users, F.col("offline_roles")),
        "isDeclarativeConfig": is_string(rules)
        & F.coalesce(vget(rules, "$", "string").contains(DECLARATIVE_MARKER), F.lit(False)),
        "enabledPurging": truthy(vget(sv, "$.purge.fn")),
        "uhcEnabled": truthy(vget(sv, "$.uhc.visit_count")),
        "numberOfConfigurableHierarchyContactTypes": _array_len(vget(sv, "$.contact_types")),
        "dhisDataSourceCount": _array_len(vget(sv, "$.dhis_data_sets")),
        "numberOfTargets": F.nullif(_array_len(vget(sv, "$.tasks.targets.items")), F.lit(0)),
        "numberOfTaskSchedulesNonDeclarative": F.nullif(_array_len(vget(sv, "$.tasks.schedules")), F.lit(0)),
        "countOfJsonReplications": F.nullif(_array_len(vget(sv, "$.replications")), F.lit(0)),
        "countOfJsonRegistrations": F.nullif(_array_len(vget(sv, "$.registrations")), F.lit(0)),
        "countOfJsonPatient_reports": F.nullif(_array_len(vget(sv, "$.patient_reports")), F.lit(0)),
        "countOfJsonSchedules": F.nullif(_array_len(vget(sv, "$.schedules")), F.lit(0)),
        "countOfJsonForms": _key_count(vget(sv, "$.forms")),
        "countOfOutboundPushes": F.nullif(_key_count(vget(sv, "$.outbound")), F.lit(0)),
        "numberOfContactForms": F.when(kept.isNotNull(), contact_forms),
        "numberOfAppForms": F.when(kept.isNotNull(), (F.size(kept) - contact_forms).cast("bigint")),
        "appSettingRevs": rev_number(vget(F.col("doc_v"), "$._rev", "string")),
        "formRevs": F.aggregate(kept, F.lit(0).cast("bigint"),
                                lambda acc, e: acc + rev_number(vget(e, "$.value.rev", "string"))),
        "permission_users": F.transform("perm_list", lambda q: F.struct(
            q["name"].alias("permission"), _holders(users, q["roles"]).alias("users"))),
        "transition_map": F.transform_values(
            F.coalesce(transitions, F.create_map().cast("map<string,variant>")),
            lambda k, v: truthy(v) & ~truthy(vget(v, "$.disable"))),
    }
    return p.select("*", *[c.alias(n) for n, c in metrics.items()])


def profiles(responses: DataFrame, urls: DataFrame) -> DataFrame:
    return with_profile(profiled_scrapes(responses, urls))


def user_roles(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """Which live users hold which role, per profiled scrape (distinct pairs)."""
    pairs = F.array_distinct(F.flatten(F.transform("live_users", lambda u: F.transform(
        u["roles"], lambda r: F.struct(r.alias("role"), u["id"].alias("user_id"))))))
    p = profiles(responses, urls)
    return p.select(*K, F.explode(pairs).alias("r")).where(F.col("r.role").isNotNull()).select(
        *K, "r.role", "r.user_id")


def user_counts(responses: DataFrame, urls: DataFrame) -> DataFrame:
    return profiles(responses, urls).select(*K, *COUNT_METRICS)


def permission_users(responses: DataFrame, urls: DataFrame) -> DataFrame:
    p = profiles(responses, urls)
    return p.select(*K, F.explode("permission_users").alias("q")).select(*K, "q.permission", "q.users")


def feature_flags(responses: DataFrame, urls: DataFrame) -> DataFrame:
    return profiles(responses, urls).select(*K, *FLAG_METRICS)


def config_sizes(responses: DataFrame, urls: DataFrame) -> DataFrame:
    return profiles(responses, urls).select(*K, *SIZE_METRICS)


def form_counts(responses: DataFrame, urls: DataFrame) -> DataFrame:
    return profiles(responses, urls).select(*K, *FORM_METRICS)


def revision_counts(responses: DataFrame, urls: DataFrame) -> DataFrame:
    return profiles(responses, urls).select(*K, *REV_METRICS)


def transition_flags(responses: DataFrame, urls: DataFrame) -> DataFrame:
    p = profiles(responses, urls)
    return p.select(*K, F.explode("transition_map").alias("transition", "enabled"))


PROFILE_METRICS = COUNT_METRICS + FLAG_METRICS + SIZE_METRICS + FORM_METRICS + REV_METRICS


def profile_columns() -> list[Column]:
    """The config_profile columns of a ``with_profile`` row."""
    return [
        *[F.col(c) for c in K], F.col("url"), F.col("status"),
        *[F.col(c) for c in PROFILE_METRICS],
        F.coalesce(F.map_from_entries("permission_users"), F.create_map().cast("map<string,bigint>")).alias("permissions"),
        F.col("transition_map").cast(T.MapType(T.StringType(), T.BooleanType())).alias("transitions"),
    ]


def config_profile(responses: DataFrame, urls: DataFrame) -> DataFrame:
    """The full configuration profile per profiled scrape."""
    return profiles(responses, urls).select(*profile_columns())


#: What a stored profile holds in place of a metric without a value; other sizes hold 'n/a'.
ABSENT = {"dhisDataSourceCount": False, "countOfJsonForms": False}


def _stored(metric: str) -> Column:
    value = F.col(metric)
    if metric == "uhcEnabled":
        return F.when(value, value.cast("variant")).otherwise(F.lit("disabled").cast("variant"))
    if metric in SIZE_METRICS:
        return F.coalesce(value.cast("variant"), F.lit(ABSENT.get(metric, "n/a")).cast("variant"))
    return value.cast("variant")


def analysis_document(profile: DataFrame) -> Column:
    """The stored analysis document of a config_profile row: a flat JSON object of the metrics,
    with ``permission.<name>`` counts and ``transitions.<name>`` flags ('true' or '').

    Sizes without a value are 'n/a', or false for data sets and forms; a switched-off
    ``uhcEnabled`` is 'disabled'."""
    fixed = F.create_map(*[x for c in ["url", "status", *PROFILE_METRICS] for x in (F.lit(c), _stored(c))])
    perms = F.transform_values(
        F.transform_keys("permissions", lambda k, v: F.concat(F.lit("permission."), k)),
        lambda k, v: v.cast("variant"))
    trans = F.transform_values(
        F.transform_keys("transitions", lambda k, v: F.concat(F.lit("transitions."), k)),
        lambda k, v: F.when(v, F.lit("true")).otherwise(F.lit("")).cast("variant"))
    return F.to_json(F.to_variant_object(F.map_concat(fixed, perms, trans)))
