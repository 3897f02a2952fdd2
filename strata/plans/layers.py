"""Jobs that return one silver or gold table built from a folder of raw tables.

Each job takes ``(spark, source_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.model import Warehouse


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir, strict=False).sales


def silver_sales_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales that fail on an impossible eight-digit date."""
    return Warehouse(spark, source_dir, strict=True).sales


def silver_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).erp_customers


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).categories


def gold_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_customers.df


def gold_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_products.df


def gold_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_sales()
