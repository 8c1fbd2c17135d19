"""User resolution: keep, translate or anonymise every user reference.

Every reference is reduced to (user_key, email); the key is accountId in
cloud mode and name otherwise. Each distinct pair is resolved once, by the
first matching rule:

1. the reference is absent, null or {}           -> placeholder
2. the user is not exempt                        -> placeholder
   (stored flag first, else a successful directory lookup with an exempt
   group, else not exempt)
3. cloud mode                                    -> user key
4. no email                                      -> user key
5. stored account id for the exact email         -> that id
6. the target search has candidates              -> first candidate's id (placeholder if null)
7. otherwise                                     -> placeholder

Rule-1 references never reach a join, so a flood of unassigned issues does
not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow import schemas
from issueflow.config import ExportConfig
from issueflow.functions.json import member
from issueflow.operators.lookups import Lookup

_EMPTY_OBJECT = r"^\s*\{\s*\}\s*$"


def _user(u: Column, empty: Column, cfg: ExportConfig) -> Column:
    given = lambda value: F.when(~empty, value)
    return F.struct(
        empty.alias("empty"),
        given(u[cfg.user_key_member]).alias("user_key"),
        given(u["emailAddress"]).alias("email"),
        given(u["accountId"]).alias("account_id"),
        given(u["name"]).alias("name"),
        F.lit(False).alias("bare"),
    )


def user_from_json(text: Column, cfg: ExportConfig) -> Column:
    """struct(empty, user_key, email, account_id, name, bare) of a user given as JSON text."""
    u = F.from_json(text, schemas.USER_DDL)
    return _user(u, text.isNull() | (F.trim(text) == "null") | text.rlike(_EMPTY_OBJECT) | u.isNull(), cfg)


def user_from_struct(u: Column, cfg: ExportConfig) -> Column:
    """The same of a user given as a struct."""
    return _user(u, u.isNull() | (u["accountId"].isNull() & u["name"].isNull() & u["emailAddress"].isNull()), cfg)


def user_from_bare_value(text: Column) -> Column:
    """The same of a user-picker value that is not an object: a user with only that email and no key."""
    none = F.lit(None).cast("string")
    return F.struct(
        F.lit(False).alias("empty"),
        none.alias("user_key"),
        F.get_json_object(F.concat(F.lit("["), text, F.lit("]")), "$[0]").alias("email"),
        none.alias("account_id"),
        none.alias("name"),
        F.lit(True).alias("bare"),
    )


def directory_flags(profiles: DataFrame, cfg: ExportConfig) -> DataFrame:
    """user_key, exempt from successful directory lookups, keyed by the mode's user key."""
    groups = list(cfg.exempt_groups)
    hit = F.exists(
        F.coalesce(F.col("groups.items"), F.array().cast("array<struct<name:string>>")),
        lambda g: g["name"].isin(groups),
    )
    return (
        profiles.where(F.col("http_status") == 200)
        .select(F.col(cfg.user_key_member).alias("user_key"), F.coalesce(hit, F.lit(False)).alias("hit"))
        .where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.max(F.col("hit").cast("int")).cast("boolean").alias("dir_exempt"))
    )


def map_accounts(stored_accounts: DataFrame, searches: DataFrame, cfg: ExportConfig) -> DataFrame:
    """email, account_id, source ('stored', 'search' or 'none'), new.

    Covers every email of the stored account state and of the searches.
    """
    first = searches.where(F.size("results") > 0).select(
        "email", F.col("results")[0]["accountId"].alias("candidate"), F.lit(True).alias("has_candidates")
    )
    stored = stored_accounts.select("email", F.col("account_id").alias("stored_id"))
    emails = stored.select("email").unionByName(searches.select("email")).distinct()
    j = emails.join(stored, "email", "left").join(first, "email", "left")
    stored_ok = F.col("stored_id").isNotNull() & (F.col("stored_id") != "")
    source = (
        F.when(stored_ok, F.lit("stored"))
        .when(F.col("has_candidates"), F.lit("search"))
        .otherwise(F.lit("none"))
    )
    account = (
        F.when(stored_ok, F.col("stored_id"))
        .when(F.col("has_candidates"), F.coalesce(F.col("candidate"), F.lit(cfg.placeholder)))
    )
    return j.select("email", account.alias("account_id"), source.alias("source"), (source == "search").alias("new"))


def resolve_pairs(
    pairs: DataFrame,
    stored_flags: DataFrame,
    profiles: DataFrame,
    stored_accounts: DataFrame,
    searches: DataFrame,
    cfg: ExportConfig,
) -> DataFrame:
    """Resolve distinct (user_key, email) pairs: user_key, email, identity, rule, plus
    the facts later state refreshes need (stored, dir_exempt, account_source)."""
    flags = stored_flags.select("user_key", F.col("exempt").alias("stored_exempt"))
    j = pairs.join(flags, pairs["user_key"].eqNullSafe(flags["user_key"]) & flags["user_key"].isNotNull(), "left").drop(flags["user_key"])
    dirf = directory_flags(profiles, cfg)
    j = j.join(dirf, j["user_key"].eqNullSafe(dirf["user_key"]) & dirf["user_key"].isNotNull(), "left").drop(dirf["user_key"])
    exempt = F.coalesce(F.col("stored_exempt"), F.col("dir_exempt"), F.lit(False))
    if cfg.mode == "datacenter":
        acc = map_accounts(stored_accounts, searches, cfg).select(
            "email", F.col("account_id").alias("acc_id"), F.col("source").alias("acc_source")
        )
        j = j.join(acc, j["email"].eqNullSafe(acc["email"]) & acc["email"].isNotNull(), "left").drop(acc["email"])
    else:
        j = j.withColumn("acc_id", F.lit(None).cast("string")).withColumn(
            "acc_source", F.lit(None).cast("string")
        )
    no_email = F.col("email").isNull() | (F.col("email") == "")
    rule = (
        F.when(~exempt, F.lit(2))
        .when(F.lit(cfg.mode == "cloud"), F.lit(3))
        .when(no_email, F.lit(4))
        .when(F.col("acc_source") == "stored", F.lit(5))
        .when(F.col("acc_source") == "search", F.lit(6))
        .otherwise(F.lit(7))
    )
    identity = (
        F.when(rule == 2, F.lit(cfg.placeholder))
        .when(rule.isin(3, 4), F.col("user_key"))
        .when(rule.isin(5, 6), F.col("acc_id"))
        .otherwise(F.lit(cfg.placeholder))
    )
    return j.select(
        "user_key",
        "email",
        identity.alias("identity"),
        rule.cast("int").alias("rule"),
        F.col("stored_exempt").isNotNull().alias("flag_stored"),
        F.col("dir_exempt"),
        F.col("acc_source"),
        F.col("acc_id"),
    )


def user_references(issues: DataFrame, custom_values: DataFrame | None, cfg: ExportConfig) -> DataFrame:
    """Every user reference of the issues: key, role, pos, sub, u (see user_from_json).

    Roles: reporter, assignee, attachment (pos), comment (pos), history (pos),
    and the user pickers (userpicker, multiuserpicker; sub is the field id).
    custom_values, when given, holds (key, field_id, field_type, value_json)
    of truthy allowed custom values.
    """
    from issueflow.operators.issues import raw_attachments, raw_comments

    f = F.col("fields")
    top = issues.select(
        "key",
        F.explode(
            F.array(
                F.struct(F.lit("reporter").alias("role"), user_from_json(member(f, "reporter"), cfg).alias("u")),
                F.struct(F.lit("assignee").alias("role"), user_from_json(member(f, "assignee"), cfg).alias("u")),
            )
        ).alias("r"),
    ).select(
        "key", F.col("r.role").alias("role"), F.lit(0).alias("pos"), F.lit(None).cast("string").alias("sub"), F.col("r.u").alias("u")
    )
    att = raw_attachments(issues).select(
        "key", F.lit("attachment").alias("role"), "pos", F.lit(None).cast("string").alias("sub"),
        user_from_json(F.col("author_json"), cfg).alias("u"),
    )
    com = raw_comments(issues).select(
        "key", F.lit("comment").alias("role"), "pos", F.lit(None).cast("string").alias("sub"),
        user_from_json(F.col("author_json"), cfg).alias("u"),
    )
    hist = issues.select("key", F.posexplode("changelog.histories").alias("pos", "h")).select(
        "key", F.lit("history").alias("role"), F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("string").alias("sub"), user_from_struct(F.col("h.author"), cfg).alias("u"),
    )
    refs = top.unionByName(att).unionByName(com).unionByName(hist)
    if custom_values is not None:
        refs = refs.unionByName(picker_references(custom_values, cfg))
    return refs


def picker_references(custom_values: DataFrame, cfg: ExportConfig) -> DataFrame:
    """References held by user-picker custom values (key, role, pos, sub=field_id, u)."""
    single = custom_values.where(F.col("field_type").endswith(":userpicker"))
    single_u = F.when(
        F.substring(F.ltrim("unwrapped_json"), 1, 1) == "{", user_from_json(F.col("unwrapped_json"), cfg)
    ).otherwise(user_from_bare_value(F.col("unwrapped_json")))
    singles = single.select(
        "key", F.lit("userpicker").alias("role"), F.lit(0).alias("pos"), F.col("field_id").alias("sub"),
        single_u.alias("u"),
    )
    multi = custom_values.where(F.col("field_type").endswith(":multiuserpicker"))
    elements = multi.select(
        "key",
        "field_id",
        F.posexplode(
            F.arrays_zip(
                F.from_json("value_json", "array<string>").alias("e"),
                F.from_json("value_json", "array<variant>").alias("v"),
            )
        ).alias("epos", "ev"),
    )
    objects = elements.where(F.schema_of_variant(F.col("ev.v")).startswith("OBJECT"))
    multis = objects.select(
        "key", F.lit("multiuserpicker").alias("role"), F.col("epos").cast("int").alias("pos"),
        F.col("field_id").alias("sub"), user_from_json(F.col("ev.e"), cfg).alias("u"),
    )
    return singles.unionByName(multis)


def identity_lookup(
    refs: DataFrame,
    stored_flags: DataFrame,
    profiles: DataFrame,
    stored_accounts: DataFrame,
    searches: DataFrame,
    cfg: ExportConfig,
) -> Lookup:
    """The resolved identity of every distinct non-empty (user_key, email) pair, materialised."""
    pairs = refs.where(~F.col("u.empty")).select("u.user_key", "u.email").distinct()
    resolved = resolve_pairs(pairs, stored_flags, profiles, stored_accounts, searches, cfg)
    return Lookup(resolved, cfg.broadcast_rows)


def attach_identities(refs: DataFrame, lookup: Lookup, cfg: ExportConfig) -> DataFrame:
    """refs plus identity and rule. Empty references take the placeholder by rule 1."""
    table = lookup.side().select(
        F.col("user_key").alias("_k"), F.col("email").alias("_e"), F.col("identity").alias("_id"), F.col("rule").alias("_rule")
    )
    empty = refs.where(F.col("u.empty")).select(
        "*", F.lit(cfg.placeholder).alias("identity"), F.lit(1).alias("rule")
    )
    known = refs.where(~F.col("u.empty"))
    cond = F.col("u.user_key").eqNullSafe(F.col("_k")) & F.col("u.email").eqNullSafe(F.col("_e"))
    joined = known.join(table, cond, "left").select(
        *[F.col(c) for c in refs.columns],
        F.coalesce(F.col("_id"), F.lit(cfg.placeholder)).alias("identity"),
        F.coalesce(F.col("_rule"), F.lit(2)).alias("rule"),
    )
    return empty.unionByName(joined)


def refresh_user_state(
    lookup: Lookup,
    stored_flags: DataFrame,
    stored_accounts: DataFrame,
    cfg: ExportConfig,
) -> DataFrame:
    """New user state (kind, k, v): stored entries win; new lookups and accounts are added.

    Exemption: each referenced user key that is not stored and whose lookup
    succeeded, with its directory flag. Account (datacenter mode): each email
    resolved by rule 6, with the id it gave.
    """
    resolved = lookup.df
    stored_ex = stored_flags.select(
        F.lit("exemption").alias("kind"), F.col("user_key").alias("k"),
        F.when(F.col("exempt"), "True").otherwise("False").alias("v"),
    )
    fresh_ex = (
        resolved.where(~F.col("flag_stored") & F.col("dir_exempt").isNotNull() & F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(F.max(F.col("dir_exempt").cast("int")).cast("boolean").alias("ex"))
        .join(stored_flags.select("user_key"), "user_key", "left_anti")
        .select(
            F.lit("exemption").alias("kind"), F.col("user_key").alias("k"),
            F.when(F.col("ex"), "True").otherwise("False").alias("v"),
        )
    )
    stored_ac = stored_accounts.select(
        F.lit("account").alias("kind"), F.col("email").alias("k"), F.col("account_id").alias("v")
    )
    out = stored_ex.unionByName(fresh_ex).unionByName(stored_ac)
    if cfg.mode == "datacenter":
        fresh_ac = (
            resolved.where(F.col("rule") == 6)
            .select("email", "acc_id")
            .distinct()
            .join(stored_accounts.select("email"), "email", "left_anti")
            .select(F.lit("account").alias("kind"), F.col("email").alias("k"), F.col("acc_id").alias("v"))
        )
        out = out.unionByName(fresh_ac)
    return out
