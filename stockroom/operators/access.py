"""Entitlements: which stores and item categories each user may see, and grant administration.

Grants are rows of ``user_store_access`` and ``user_category_access``. A user without store grants is
unrestricted; category grants count only while the category still exists in the item master, and a user
left with none is unrestricted (access fails open; ``strict=True`` shows such a user nothing instead).
These are data filters applied by joins, not a security boundary.

The grant tables and the store master are dimension-sized: they grow with staff and stores, not with
movements. Functions that list every user's visible stores produce users times stores rows by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import in_list
from stockroom.sources.tables import Tables


class GrantError(ValueError):
    """A grant change names a NULL or unknown store or category; the whole batch is rejected."""


def grant_users(t: Tables) -> DataFrame:
    """Every distinct ``user_id`` in either grant table."""
    return t.user_store_access.select("user_id").unionByName(t.user_category_access.select("user_id")).distinct()


def catalog_categories(t: Tables) -> DataFrame:
    """Distinct non-NULL categories of the item master."""
    return t.product_file.select("category").filter(F.col("category").isNotNull()).distinct()


def allowed_stores(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """``user_id, stores``: sorted granted codes (stale ones kept); NULL when the user has no grant."""
    users = grant_users(t) if users is None else users.select("user_id").distinct()
    lists = t.user_store_access.groupBy("user_id").agg(F.sort_array(F.collect_list("store_code")).alias("stores"))
    return users.join(lists, "user_id", "left")


def allowed_categories(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """``user_id, categories``: granted categories still in the catalog, sorted; NULL when none remain."""
    users = grant_users(t) if users is None else users.select("user_id").distinct()
    live = t.user_category_access.join(catalog_categories(t), "category", "left_semi")
    lists = live.groupBy("user_id").agg(F.sort_array(F.collect_list("category")).alias("categories"))
    return users.join(lists, "user_id", "left")


def effective_stores(t: Tables, requests: DataFrame) -> DataFrame:
    """Resolve requested store lists (``user_id, request_id, stores``) against each user's grants.

    Unrestricted user: the request unchanged. No request: the grants. Otherwise the requested codes
    that are granted, sorted, repeats kept, possibly empty.
    """
    allowed = allowed_stores(t, requests.select("user_id")).withColumnRenamed("stores", "allowed")
    req = F.col("stores")
    granted_part = F.sort_array(F.filter(req, lambda x: F.array_contains(F.col("allowed"), x)))
    resolved = (
        F.when(F.col("allowed").isNull(), req).when(req.isNull(), F.col("allowed")).otherwise(granted_part)
    )
    return requests.join(allowed, "user_id", "left").select("user_id", "request_id", resolved.alias("stores"))


def visible_stores(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """``user_id, store_code, store_name``: store master rows each user may see.

    Restricted users see the stores their grants name (an equi-join; stale codes show nothing).
    Unrestricted users see every store, which is the product of those users and the store master.
    """
    users = grant_users(t) if users is None else users.select("user_id").distinct()
    stores = t.store_master.select("store_code", "store_name")
    grants = t.user_store_access.join(users, "user_id", "left_semi").select("user_id", "store_code").distinct()
    restricted = grants.join(stores, "store_code").select("user_id", "store_code", "store_name")
    free_users = users.join(grants.select("user_id"), "user_id", "left_anti")
    everything = free_users.crossJoin(stores)
    return restricted.unionByName(everything.select("user_id", "store_code", "store_name"))


def user_store_scope(t: Tables, user_id: str | None) -> DataFrame | None:
    """Store master rows ``user_id`` may see, or ``None`` when the user is unrestricted (or not given)."""
    if user_id is None:
        return None
    grants = t.user_store_access.filter(F.col("user_id") == user_id).select("store_code")
    if grants.isEmpty():
        return None
    return t.store_master.join(grants.distinct(), "store_code", "left_semi")


def user_category_scope(t: Tables, user_id: str | None, strict: bool = False) -> DataFrame | None:
    """Categories ``user_id`` may see, or ``None`` when unrestricted.

    Granted categories missing from the catalog do not count; with none left the user is unrestricted
    unless ``strict`` (then the user sees nothing).
    """
    if user_id is None:
        return None
    granted = t.user_category_access.filter(F.col("user_id") == user_id).select("category").distinct()
    if granted.isEmpty():
        return None
    live = granted.join(catalog_categories(t), "category", "left_semi")
    if live.isEmpty():
        return granted.limit(0) if strict else None
    return live


def visible_products(t: Tables, user_id: str | None, strict: bool = False) -> DataFrame:
    """Item master rows ``user_id`` may see; a restricted user never sees a NULL category."""
    cats = user_category_scope(t, user_id, strict)
    if cats is None:
        return t.product_file
    return t.product_file.join(cats, "category", "left_semi").select(*t.product_file.columns)


def user_product_scope(t: Tables, user_id: str | None, strict: bool = False) -> DataFrame | None:
    """Like :func:`visible_products`, but ``None`` when the user sees every item."""
    cats = user_category_scope(t, user_id, strict)
    if cats is None:
        return None
    return t.product_file.join(cats, "category", "left_semi").select(*t.product_file.columns)


def visible_store_rows(t: Tables, user_id: str | None) -> DataFrame:
    """Store master rows ``user_id`` may see (all for ``None`` or an unrestricted user)."""
    scope = user_store_scope(t, user_id)
    return t.store_master if scope is None else scope


def own_grants(t: Tables, user_id: str) -> DataFrame:
    """``user_id, grant_type, value``: the user's own rows of both grant tables."""
    stores = t.user_store_access.filter(F.col("user_id") == user_id).select(
        "user_id", F.lit("store").alias("grant_type"), F.col("store_code").alias("value")
    )
    cats = t.user_category_access.filter(F.col("user_id") == user_id).select(
        "user_id", F.lit("category").alias("grant_type"), F.col("category").alias("value")
    )
    return stores.unionByName(cats)


def entries(t: Tables) -> DataFrame:
    """``user_id, grant_type, value`` of every store grant, category grant and administrator."""
    admins = t.admin_users.select("user_id", F.lit("admin").alias("grant_type"), F.lit("").alias("value"))
    return admins.unionByName(t.user_store_access.select("user_id", F.lit("store").alias("grant_type"), F.col("store_code").alias(
        "value"))).unionByName(t.user_category_access.select("user_id", F.lit("category").alias("grant_type"), F.col("category").alias("value")))


def _replace_grants(grants: DataFrame, changes: DataFrame, list_col: str, value_col: str,
                    valid: DataFrame, what: str) -> DataFrame:
    """Validate ``changes`` (``user_id, <list_col>``) as a whole, then replace each changed user's rows."""
    elements = changes.select("user_id", F.explode(list_col).alias(value_col))
    bad = elements.join(valid, value_col, "left_anti").limit(1).collect()
    if bad:
        raise GrantError(f"unknown or NULL {what} {bad[0][value_col]!r} for user {bad[0]['user_id']!r}")
    kept = grants.join(changes.select("user_id"), "user_id", "left_anti")
    new = elements.distinct()
    return kept.unionByName(new.select(*grants.columns))


def set_store_grants(t: Tables, changes: DataFrame, caller: str | None = None) -> DataFrame:
    """Replace users' store grants by the distinct codes of their new lists (``user_id, stores``).

    NULL or empty clears a user's grants. A NULL element or a code missing from the store master
    rejects the whole batch (:class:`GrantError`) and nothing changes. Returns the new grant table.
    With ``caller``, raises unless that user is an administrator.
    """
    _admin_only(t, caller)
    valid = t.store_master.select("store_code").filter(F.col("store_code").isNotNull()).distinct()
    return _replace_grants(t.user_store_access, changes, "stores", "store_code", valid, "store")


def set_category_grants(t: Tables, changes: DataFrame, caller: str | None = None) -> DataFrame:
    """Replace users' category grants (``user_id, categories``), validated against catalog categories."""
    _admin_only(t, caller)
    return _replace_grants(t.user_category_access, changes, "categories", "category", catalog_categories(t),
                           "category")


def all_stores(t: Tables, caller: str | None = None) -> DataFrame:
    """Every store, unscoped, sorted by name then code."""
    _admin_only(t, caller)
    return t.store_master.select("store_code", "store_name").orderBy("store_name", "store_code")


def all_categories(t: Tables, caller: str | None = None) -> DataFrame:
    """Every distinct non-NULL catalog category, unscoped, sorted."""
    _admin_only(t, caller)
    return catalog_categories(t).orderBy("category")


def store_grants(t: Tables, caller: str | None = None) -> DataFrame:
    """Every store grant, sorted by user then store."""
    _admin_only(t, caller)
    return t.user_store_access.select("user_id", "store_code").orderBy("user_id", "store_code")


def category_grants(t: Tables, caller: str | None = None) -> DataFrame:
    """Every category grant, in no particular order."""
    _admin_only(t, caller)
    return t.user_category_access.select("user_id", "category")


def is_admin(t: Tables, users: DataFrame) -> DataFrame:
    """``user_id, is_admin`` for each given user."""
    admins = t.admin_users.select("user_id").distinct().withColumn("is_admin", F.lit(True))
    return users.select("user_id").join(admins, "user_id", "left").select(
        "user_id", F.coalesce(F.col("is_admin"), F.lit(False)).alias("is_admin")
    )


def require_admin(t: Tables, caller: str) -> None:
    """Raise unless ``caller`` is an administrator."""
    if t.admin_users.filter(F.col("user_id") == caller).isEmpty():
        raise PermissionError(f"user {caller!r} is not an administrator")


def _admin_only(t: Tables, caller: str | None) -> None:
    if caller is not None:
        require_admin(t, caller)


def list_users(t: Tables, caller: str | None = None) -> DataFrame:
    """Users sorted by email (NULL emails last)."""
    _admin_only(t, caller)
    return t.users.select("user_id", "email").orderBy(F.asc_nulls_last("email"))


def prune_grants(grants: DataFrame, users: DataFrame) -> DataFrame:
    """Drop grant or admin rows whose user no longer exists."""
    return grants.join(users.select("user_id"), "user_id", "left_semi")


def categories(t: Tables, user_id: str | None = None, strict: bool = False) -> DataFrame:
    """Distinct non-NULL categories ``user_id`` may see, sorted."""
    return (
        visible_products(t, user_id, strict).select("category").filter(F.col("category").isNotNull())
        .distinct().orderBy("category")
    )


def sub_categories(t: Tables, user_id: str | None = None, strict: bool = False) -> DataFrame:
    """Distinct non-NULL sub-categories among the items ``user_id`` may see, sorted."""
    return (
        visible_products(t, user_id, strict).select("sub_category").filter(F.col("sub_category").isNotNull())
        .distinct().orderBy("sub_category")
    )


def sub_categories_for(t: Tables, categories_: list[str] | None, user_id: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Distinct sub-categories ``user_id`` may see within the chosen categories (exact match)."""
    items = visible_products(t, user_id, strict)
    cond = in_list("category", categories_)
    if cond is not None:
        items = items.filter(cond)
    return (
        items.select("sub_category").filter(F.col("sub_category").isNotNull()).distinct().orderBy("sub_category")
    )
