"""What the cleaning job leaves out and why, and regions that its rules may have got wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.config import DEFAULT_RULES, NOT_RECOGNIZED, CleaningRules
from advertflow.functions.columns import contains_any, whole_number_or_zero
from advertflow.operators.dedup import LISTING_TIEBREAK, listing_key, newest_first_fields
from advertflow.operators.regions import classify_region
from advertflow.plans import listings as L
from advertflow.sources.intermediate import stored


def rejected_listings(raw: DataFrame, region_rules: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """``id`` and ``updatedAt`` of every raw row that is not in the cleaned table, with the first step that drops it.

    Together with the cleaned table they are as many rows as ``raw``.  Of several equal rows one
    is kept and the others are listed as duplicates, one by one.

    Rows that pass the filters are counted by key and content, so copies are summed up before the shuffle,
    and each key's survivor is joined back to them; no window takes in a whole key.
    """
    fails = lambda passes: ~F.coalesce(passes, F.lit(False))
    offer, kind, text = F.col("data_offerType"), F.col("data_type"), F.col("data_description")
    price = whole_number_or_zero("data_priceTotal")
    floors = F.lit(False)
    for name, floor in rules.price_floors:
        floors = floors | ((offer == name) & (price >= floor))
    filtered = (
        F.when(fails(F.col("createdAt") >= rules.since), "filter_since")
        .when(fails(floors), "filter_price_floor")
        .when(fails(~offer.isin(*rules.excluded_offer_types) & ~kind.isin(*rules.excluded_property_types)), "filter_categories")
        .when(fails(~contains_any(text, rules.room_rental_patterns, ignore_case=True)), "filter_keywords")
    )
    # The region rules only run on rows that pass so far.
    typed = raw.select(*L.typed_listing_columns(), "updatedAt", filtered.alias("reason"))
    typed = typed.withColumn("where", F.when(F.col("reason").isNull(), F.col("Address")))
    tagged = classify_region(typed, region_rules, address="where")
    placed = (F.col("District") != "") & (F.col("City") != "") & (F.col("Region") != NOT_RECOGNIZED)
    tagged = tagged.withColumn("reason", F.coalesce("reason", F.when(fails(placed), "filter_located")))
    deleted = F.lit(None).cast("string")
    for name, _, flag in reversed(L.STEPS):
        if flag is not None:
            deleted = F.when(F.col(flag), name).otherwise(deleted)
    dropped = tagged.where("reason is not null").select(F.col("Id").alias("id"), "updatedAt", "reason")
    passed = L.add_cleaning_trace(tagged.where("reason is null").withColumn(L.KEY, listing_key()), rules)
    order = F.struct(*newest_first_fields("Date", "Id", LISTING_TIEBREAK), F.col("updatedAt"))
    rows = passed.groupBy(F.md5(L.KEY).alias("key"), order.alias("order"), "Id", "updatedAt", deleted.alias("deleted")).agg(F.count("*").alias("n"))
    rows = stored(rows, "keyed-rows")
    joined = rows.join(rows.groupBy("key").agg(F.min("order").alias("survivor")), "key")
    survives = F.col("order").eqNullSafe(F.col("survivor"))
    copies = F.array_repeat(F.lit("dedup_keep_latest"), (F.col("n") - survives.cast("int")).cast("int"))
    reasons = F.when(survives & F.col("deleted").isNotNull(), F.array_append(copies, F.col("deleted"))).otherwise(copies)
    return dropped.unionByName(joined.select(F.col("Id").alias("id"), "updatedAt", F.explode(reasons).alias("reason")))


def region_conflicts(listings: DataFrame, region_rules: DataFrame) -> DataFrame:
    """Adverts that an address fragment puts into another region than their district's own, counted by district and fragment.

    ``district_region`` is the region of the first rule that names the district itself.  Of several
    fragments that match, the one that decided is named: the first by order, then by id.
    Districts without a rule are absent.
    """
    own = F.min(F.struct("rule_order", "region"))["region"]
    districts = region_rules.where("match_kind = 'district' and match_value <> ''").groupBy(F.col("match_value").alias("District")).agg(own.alias("district_region"))
    conflicts = listings.select("District", "Region", F.lower("Address").alias("address")).join(districts, "District").where("Region != district_region")
    fragments = region_rules.where("match_kind = 'address' and match_value <> ''").orderBy("rule_order", "rule_id").collect()
    matches = [F.when((F.col("Region") == r.region) & F.col("address").contains(F.lower(F.lit(r.match_value))), F.lit(r.match_value)) for r in fragments]
    fragment = F.coalesce(*matches, F.lit(None).cast("string"))
    return conflicts.groupBy("District", "district_region", "Region", fragment.alias("fragment")).agg(F.count("*").alias("listings"))
