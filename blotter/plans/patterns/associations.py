"""Association rules for categories that co-occur on the same block in the same month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.bounded import broadcast_if_small
from blotter.operators.fields import select_typed_fields
from blotter.sources.datasets import read_incidents
from blotter.storage import materialize

_BASKET_KEYS = ["block", "month_number"]


def mine_association_rules(
    incidents: DataFrame, min_baskets: int = 2, support_divisor: int = 2000
) -> DataFrame:
    """Mine rules with one or two antecedent categories and one consequent, using Apriori.

    A basket is the set of categories for one block and month. A rule must hold in at least
    ``min_baskets`` baskets and have support of at least ``1 / support_divisor``. Infrequent
    categories are dropped before baskets are built, identical baskets are aggregated into one
    weighted row, and only frequent pairs are extended to triples.
    """
    items = materialize(
        select_typed_fields(incidents, [*_BASKET_KEYS, "category"]).distinct()
    )
    num_baskets = items.select(*_BASKET_KEYS).distinct().count()
    min_support_count = max(min_baskets, -(-num_baskets // support_divisor))

    def find_frequent_itemsets(candidates: DataFrame) -> DataFrame:
        support = candidates.groupBy("itemset").agg(F.sum("weight").alias("baskets"))
        return materialize(support.filter(F.col("baskets") >= min_support_count))

    items = items.withColumns({"itemset": F.array("category"), "weight": F.lit(1)})
    singletons = find_frequent_itemsets(items)
    baskets = materialize(
        items.join(broadcast_if_small(singletons), "itemset", "left_semi")
        .groupBy(*_BASKET_KEYS)
        .agg(F.sort_array(F.collect_list("category")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("weight"))
    )
    candidate_pairs = _extend_itemsets(
        _extend_itemsets(baskets.withColumn("itemset", F.array().cast("array<string>")))
    )
    pairs = find_frequent_itemsets(candidate_pairs)
    triples = find_frequent_itemsets(
        _extend_itemsets(
            candidate_pairs.join(broadcast_if_small(pairs), "itemset", "left_semi")
        )
    )

    antecedents = singletons.union(pairs).toDF("antecedent", "with_antecedent")
    consequents = singletons.selectExpr(
        "itemset[0] AS consequent", "baskets AS with_consequent"
    )
    confidence = F.col("baskets") / F.col("with_antecedent")
    return (
        pairs.union(triples)
        .withColumn("consequent", F.explode("itemset"))
        .withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
        .join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .select(
            F.array_join("antecedent", "|").alias("antecedent"),
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence * num_baskets / F.col("with_consequent")).alias("lift"),
        )
    )


def category_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that co-occur on a block in the same month, with confidence and lift."""
    return mine_association_rules(read_incidents(spark, data_dir))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``itemset`` with each category in ``rest``, its basket's sorted remainder."""
    return itemsets.select("*", F.posexplode("rest").alias("place", "category")).select(
        F.array_append("itemset", F.col("category")).alias("itemset"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
