"""Scheduled job that rebuilds all four gold products for one as-of time."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit

from plantlake.config import AS_OF
from plantlake.functions.clock import timestamp_literal
from plantlake.plans.refresh.products import PRODUCTS, DataProduct, RefreshContext
from plantlake.plans.workforce.people import EXCLUDED_SITES
from plantlake.sources.sql_names import sync_catalog, record_views
from plantlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _summarize_product(
    product: DataProduct, df: DataFrame, as_of: datetime
) -> DataFrame:
    return df.agg(
        lit(product.name).alias("product"),
        timestamp_literal(as_of).alias("as_of"),
        count("*").alias("row_count"),
        count_distinct(product.key[0]).alias("subject_count"),
        count_if(product.needs_attention()).alias("attention_rows"),
    )


def gold_refresh_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    excluded_sites: Sequence[str] = EXCLUDED_SITES,
    database: str | None = None,
) -> DataFrame:
    """Build, validate and publish each gold product not yet built with these settings, and summarize all four.

    Each product is also published to its fixed path for SQL tools. If ``database`` is set, the products are
    registered there as persistent views, which this and every later run on the same output directory repoints once
    all four are published. Input schemas are validated against the declared schemas before anything is built.
    """
    refresh = RefreshContext(spark, input_dir, as_of, excluded_sites)
    refresh.require_declared_schemas()

    warehouse = Warehouse(spark, output_dir)
    settings = {
        "as_of": as_of.isoformat(),
        "excluded_sites": sorted(set(excluded_sites)),
    }
    for product in PRODUCTS:
        if warehouse.progress(product.name) == settings:
            logger.info("%s is already built for %s", product.name, settings)
        else:
            with warehouse.change() as txn:
                staged = txn.replace(product.table, product.build(refresh))
                product.check(staged)
                product.folder.stage(txn, staged)
                txn.record(product.name, settings)
            logger.info("published %s for %s", product.name, settings)
        product.offer_to_sql(warehouse)
    if database:
        record_views(
            warehouse, database, {product.name: product.table for product in PRODUCTS}
        )
    sync_catalog(warehouse)
    summaries = [
        _summarize_product(product, warehouse.read(product.table), as_of)
        for product in PRODUCTS
    ]
    return reduce(DataFrame.unionByName, summaries)
