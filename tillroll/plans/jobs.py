"""Named jobs: each takes a session and the folder holding the shop tables.

These are the entry points a scheduler runs.  Each one reads whole tables
from `data_dir` and returns a lazy DataFrame; jobs that also write side
outputs put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CLEANING
from tillroll.functions.text import is_upper_case, strip_outer
from tillroll.operators import baskets, cancellations, cardinality, completion, history, labels, modelling, prices, profile, quality, recommendations, reviews, rfm, sales, similarity
from tillroll.operators.cleaning import clean_lines as clean
from tillroll.operators.cleaning import label_totals
from tillroll.operators.normalize import normalize_lines
from tillroll.plans.monthly_loads import load_by_month
from tillroll.session import job_dir, shared_dir
from tillroll.sources import csv_lines, sinks
from tillroll.sources.tables import branch_lines, invoice_csv, invoice_lines, label_reviews


def _norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_lines(invoice_lines(spark, data_dir))


# ---- description repair -------------------------------------------------

def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines turned into the 17-column cleaned table."""
    return clean(invoice_lines(spark, data_dir))


def resolve_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired description and issue tag per normalised (stock code, description)."""
    return labels.resolve_descriptions(_norm(spark, data_dir))


def issue_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staff notes of conflicting codes with their issue category."""
    return labels.issue_notes(_norm(spark, data_dir))


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staff notes per issue category."""
    return labels.issue_counts(_norm(spark, data_dir))


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per label of every code with two or more labels."""
    return labels.label_dictionary(_norm(spark, data_dir))


def placeholder_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder labels and the first-pass winner replacing them."""
    return labels.placeholder_repairs(_norm(spark, data_dir))


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label each still-conflicting code ends with after the second pass."""
    return labels.canonical_labels(_norm(spark, data_dir))


def label_repair_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ambiguous repairs (ties, several placeholders) reported instead of failing."""
    return labels.label_repair_violations(_norm(spark, data_dir))


def clean_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of the branch stores, published only if every description repair is unambiguous."""
    path = f"{job_dir(spark, 'clean_lines_strict')}/clean_lines"
    sinks.publish(clean(branch_lines(spark, data_dir), strict=True), path)
    return spark.read.parquet(path)


def monthly_cleaning_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the invoice lines into a cleaned table month by month; report what each load adds and relabels."""
    return load_by_month(invoice_lines(spark, data_dir), job_dir(spark, "monthly_cleaning_loads"))


def merge_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether keys repeat on the sides of the workflow's merges where they must be unique."""
    raw = invoice_lines(spark, data_dir)
    repair = labels.repair_labels(normalize_lines(raw))
    dictionary = labels.label_dictionary(raw, repair.weights)
    heaviest = dictionary.groupBy("stock_code").agg(F.max("net_quantity").alias("net_quantity"))
    placeholders = dictionary.where(F.col("description").contains(DEFAULT_CLEANING.placeholder))
    customers = rfm.customer_metrics(raw, with_counts=False)
    merges = [
        ("top_labels", heaviest, dictionary, ["stock_code", "net_quantity"], "one_to_many"),
        ("placeholders", placeholders, labels.top_labels(repair.weights, repair.first), ["stock_code"], "one_to_one"),
        ("scores", customers, customers, ["customer_id"], "one_to_one"),
        ("segments", raw, customers, ["customer_id"], "many_to_one"),  # cleaning keeps every line and its customer
    ]
    return reduce(DataFrame.unionByName, [cardinality.merge_cardinality(*merge) for merge in merges])


# ---- customer scoring ---------------------------------------------------

def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics, scores and segment per customer."""
    return rfm.rfm_segments(invoice_lines(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend per RFM segment, every segment listed."""
    return rfm.segment_summary(rfm.rfm_segments(invoice_lines(spark, data_dir)), spark)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscored recency, frequency and spend per customer."""
    return rfm.customer_metrics(invoice_lines(spark, data_dir))


def rfm_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend for each of the 64 score combinations."""
    return rfm.score_matrix(rfm.rfm_segments(invoice_lines(spark, data_dir)), spark)


def rfm_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose metrics fall outside the scoring bins."""
    return rfm.out_of_range(rfm.customer_metrics(invoice_lines(spark, data_dir), with_counts=False))


def rfm_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned uncancelled lines of known customers, the scoring input."""
    return quality.scoring_input(clean(invoice_lines(spark, data_dir)))


def segment_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, lines and revenue per RFM segment and country."""
    raw = invoice_lines(spark, data_dir)
    return sales.segment_country_revenue(raw, rfm.rfm_segments(raw))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and first-time customers per month."""
    return sales.monthly_active_customers(invoice_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who move between segments, or stay, in each month."""
    return history.segment_migration(invoice_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers won in each month keep buying, and what they spend."""
    return history.cohort_retention(invoice_lines(spark, data_dir))


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per country and month."""
    return sales.approx_customer_counts(invoice_lines(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of each customer metric and score."""
    return profile.rfm_histograms(rfm.rfm_segments(invoice_lines(spark, data_dir)))


def trimmed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of purchase days and spend after trimming the long tail."""
    return profile.trimmed_histograms(rfm.rfm_segments(invoice_lines(spark, data_dir)))


# ---- cleaned-line reports -----------------------------------------------

def issue_lines_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and value per issue category."""
    return quality.issue_lines_by_category(label_totals(invoice_lines(spark, data_dir)))


def relabel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original and cleaned descriptions that differ, with line counts."""
    return quality.relabel_audit(label_totals(invoice_lines(spark, data_dir)))


def issue_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue-tagged lines per month and category."""
    return quality.issue_trend_by_month(label_totals(invoice_lines(spark, data_dir)))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned (stock code, description) pairs of uncancelled lines."""
    return quality.product_catalog(label_totals(invoice_lines(spark, data_dir)))


def line_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row count of every quality flag on the cleaned lines."""
    return quality.line_quality_flags(clean(invoice_lines(spark, data_dir)))


# ---- raw-line profiling and quality -------------------------------------

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type and non-null count per column of the raw lines."""
    return profile.column_profile(invoice_lines(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """n raw lines drawn uniformly without replacement."""
    return profile.sample_rows(invoice_lines(spark, data_dir), n, seed, profile.file_row())


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with exact interpolated quartiles of the raw lines."""
    return profile.describe_numeric(invoice_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once."""
    return quality.duplicate_lines(invoice_lines(spark, data_dir))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers buying under two or more countries."""
    return quality.customer_country_conflicts(invoice_lines(spark, data_dir))


def stock_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes written in several raw forms."""
    return quality.stock_code_variants(invoice_lines(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per product code."""
    return sales.approx_price_quantiles(invoice_lines(spark, data_dir))


# ---- sales reports --------------------------------------------------------

def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trends by geography: uncancelled sales per country and month."""
    return sales.revenue_by_country_month(invoice_lines(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncancelled sales per calendar day."""
    return sales.daily_sales(invoice_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per invoice."""
    return sales.invoice_totals(invoice_lines(spark, data_dir))


def cancellation_rates_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled share of each country's trade."""
    return sales.cancellation_rates_by_country(invoice_lines(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and cancelled per product code."""
    return sales.returns_by_product(invoice_lines(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest-revenue product codes per country."""
    return sales.top_products_per_country(invoice_lines(spark, data_dir))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncancelled sales per hour of the day."""
    return sales.sales_by_hour(invoice_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which purchases the units of each cancellation came from."""
    return cancellations.match_cancellations(invoice_lines(spark, data_dir))


def repair_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice lines with missing prices filled from lines of the same product code."""
    return prices.repair_missing_prices(invoice_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on at least one in a hundred invoices."""
    return baskets.products_bought_together(invoice_lines(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products to offer each customer next."""
    return recommendations.recommend_products(invoice_lines(spark, data_dir))


# ---- fuzzy label matching -------------------------------------------------

def _note_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the dictionary that are not upper case (staff notes and title variants)."""
    shared_dir(spark)
    lines = invoice_lines(spark, data_dir)
    return (
        labels.label_dictionary(lines, labels.raw_label_weights(lines).checkpoint())
        .where(~is_upper_case(F.col("description")))
        .select(F.col("description").alias("label"))
        .distinct()
    )


def suggest_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate staff notes suggested for merging."""
    return similarity.suggest_merges(_note_labels(spark, data_dir))


def _all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_lines(spark, data_dir).select(strip_outer("description").alias("label")).where(F.col("label").isNotNull()).distinct()


def similar_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of distinct descriptions scoring at least 70."""
    return similarity.similar_label_pairs(_all_labels(spark, data_dir))


def approx_similar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar description pairs, from candidates that share rare groups of characters, scored exactly."""
    return similarity.similar_label_pairs(_all_labels(spark, data_dir), approximate=True)


# ---- merge reviews ---------------------------------------------------------

def review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decision per reviewed merge pair."""
    return reviews.review_decisions(label_reviews(spark, data_dir))


def conflicting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pairs on which reviewers currently disagree."""
    return reviews.conflicting_reviews(label_reviews(spark, data_dir))


def label_merge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final label of every label with an accepted merge, chains and cycles resolved."""
    return reviews.label_merge_targets(label_reviews(spark, data_dir))


def apply_label_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines relabelled with the final labels of accepted merges."""
    targets = reviews.label_merge_targets(label_reviews(spark, data_dir))
    return reviews.apply_label_merges(invoice_lines(spark, data_dir), targets)


def unreviewed_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge suggestions nobody has decided on yet."""
    pairs = similarity.suggestion_pairs(_note_labels(spark, data_dir))
    return similarity.unreviewed_suggestions(pairs, reviews.review_decisions(label_reviews(spark, data_dir)))


def merge_review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the open merge suggestions as a headed CSV worksheet, in the order in which to review them; return it."""
    sheet = reviews.merge_review_sheet(unreviewed_suggestions(spark, data_dir), invoice_lines(spark, data_dir))
    path = f"{job_dir(spark, 'merge_review_sheet', data_dir)}/sheet"
    sinks.write_csv(sheet.orderBy("position"), path)
    return sinks.read_csv(spark, path, sheet.schema).orderBy("position")


def review_merge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue that each accepted merge moves between labels."""
    return reviews.merge_impact(invoice_lines(spark, data_dir), reviews.label_merge_targets(label_reviews(spark, data_dir)))


# ---- CSV exports -----------------------------------------------------------

def ingest_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export lines that parse and those that do not as two tables; return the good ones."""
    folder = job_dir(spark, "ingest_invoice_csv", data_dir)
    csv_lines.write_ingest(invoice_csv(spark, data_dir), folder)
    return csv_lines.read_good(spark, folder)


def complete_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with missing descriptions and prices filled from the same product code, and flags for what is still missing."""
    return completion.complete_lines(ingest_invoice_csv(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: headers, blanks, good and bad records."""
    return csv_lines.csv_file_audit(invoice_csv(spark, data_dir))


# ---- models -----------------------------------------------------------------

def customer_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of customers by their purchasing metrics."""
    return modelling.customer_kmeans(rfm.customer_metrics(invoice_lines(spark, data_dir)))


def customer_factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor loadings of customer and product measures."""
    raw = invoice_lines(spark, data_dir)
    return modelling.customer_factor_analysis(rfm.customer_metrics(raw), raw)


def product_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories by the noun that each cleaned description names."""
    return modelling.product_tagging(quality.product_catalog(label_totals(invoice_lines(spark, data_dir))))
