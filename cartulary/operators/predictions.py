"""Models for prioritizing staff work: industry code suggestions and missed annual report risk."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.operators.industries import get_assignable_industries, strip_code_tags
from cartulary.operators.primitives.frames import extend, union
from cartulary.session import materialize
from cartulary.sources.registry import Registry

HOLDOUT_MODULUS = 5

# The next three hyperparameters were tuned by cross-validation on the training set, without the holdout set.
# A description usually names its industry within this many words. Later words get a decaying weight.
NUM_LEADING_WORDS = 2

# Total pseudo-count each code receives from the word distribution of its sector (the first two digits).
SECTOR_WEIGHT = 30
SMOOTHING = 0.003


def suggest_industry_codes(registry: Registry) -> DataFrame:
    """Suggest a code for each uncoded legacy description and for a 20% holdout of the coded ones.

    The model is multinomial naive Bayes over words, trained on the remaining coded descriptions and
    on the taxonomy's titles and examples. The holdout rows are used to evaluate its accuracy.
    """
    taxonomy = get_assignable_industries(registry.industry_codes)
    descriptions = (
        registry.legacy_records.where("kind = 'description' AND text_value != ''")
        .join(taxonomy.select("code"), F.expr("naics_code = code"), "left")
        .select(
            "record_id", "code", _words(strip_code_tags("text_value")).alias("words")
        )
    )
    split_sql = f"CASE WHEN code IS NULL THEN 'uncoded' WHEN record_id % {HOLDOUT_MODULUS} = 0 THEN 'holdout' END"
    descriptions = materialize(extend(descriptions, split=split_sql))
    definitions = taxonomy.selectExpr(
        "code", "explode(array_compact(array_prepend(examples, class_title))) AS text"
    )
    train_df = union(
        descriptions.where("split IS NULL"),
        definitions.withColumn("words", _words(F.col("text"))),
    )

    inference_df = descriptions.where("split IS NOT NULL")
    predictions = inference_df.join(
        _predict_naive_bayes(train_df, inference_df.select("words").distinct()), "words"
    )
    return predictions.selectExpr(
        "record_id", "split", "code AS true_code", "suggested_code", "confidence"
    )


def predict_missed_report_risk(
    registry: Registry, train_date: date, predict_date: date
) -> DataFrame:
    """Predict the probability that each reporting business files no annual report in the year after ``predict_date``.

    A logistic regression is trained on outcomes in the year after ``train_date``.
    ``missed`` is the actual outcome, included for model evaluation.
    """
    train_df = materialize(_build_filing_features(registry, train_date))
    inference_df = _build_filing_features(registry, predict_date)
    miss_rate = train_df.agg(F.avg("label")).first()[0]
    if miss_rate in (None, 0, 1):
        # The model needs both classes to fit, so fall back to scoring by days since the last report.
        scored = extend(inference_df, risk="silent_days / (silent_days + 365.0D)")
    else:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(train_df)
        scored = model.transform(inference_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select("business_id", "silent_days", "missed", "risk")


def _words(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(F.upper(text)), F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _explode_weighted_words(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("*", "posexplode(words) AS (position, word)")
    return extend(
        exploded, weight=f"pow(least({NUM_LEADING_WORDS} / (position + 1), 1), 2)"
    )


def _count_words_by_code(train_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the weighted ``count`` of each word per code, including pseudo-counts from the code's sector."""
    code_counts = (
        _explode_weighted_words(train_df)
        .groupBy("code", "word")
        .agg(*named(count="sum(weight)"))
    )
    code_counts = materialize(extend(code_counts, sector="left(code, 2)"))
    pseudo_counts = (
        code_counts.groupBy("sector", "word")
        .agg(*named(in_sector="sum(count)"))
        .join(code_counts.groupBy("sector").agg(*named(total="sum(count)")), "sector")
        .join(extend(codes, sector="left(code, 2)"), "sector")
        .selectExpr("code", "word", f"{SECTOR_WEIGHT} * in_sector / total AS count")
    )
    return (
        union(code_counts, pseudo_counts)
        .groupBy("code", "word")
        .agg(*named(count="sum(count)"))
    )


def _predict_naive_bayes(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Return the most likely ``suggested_code`` for each ``words`` array, with its normalized probability.

    Only codes that share a word with the input are scored, which keeps this an equi-join on the word.
    Inputs with only out-of-vocabulary words get the most frequent code, with its base rate as confidence.
    """
    codes = materialize(train_df.groupBy("code").agg(*named(texts="count(*)")))
    most_frequent_code, base_rate = codes.selectExpr(
        "max_by(code, struct(texts, code))", "max(texts) / sum(texts)"
    ).first()
    word_counts = materialize(_count_words_by_code(train_df, codes))
    smoothing_mass = SMOOTHING * (word_counts.select("word").distinct().count() + 1)
    code_totals = codes.join(
        word_counts.groupBy("code").agg(*named(mass=f"sum(count) + {smoothing_mass}D")),
        "code",
    )

    lifts = (
        _explode_weighted_words(inference_df)
        .join(word_counts, "word")
        .groupBy("words", "code")
        .agg(*named(lift=f"sum(weight * ln(1 + count / {SMOOTHING}D))"))
    )
    lengths = (
        _explode_weighted_words(inference_df)
        .groupBy("words")
        .agg(*named(length="sum(weight)"))
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score_sql = "round(ln(texts) + lift - length * ln(mass), 8)"
    ranked = (
        extend(lifts.join(code_totals, "code").join(lengths, "words"), score=score_sql)
        .groupBy("words")
        .agg(
            *named(
                best="max(struct(score, code))",
                scores="sort_array(collect_list(score))",
            )
        )
    )
    confidence = F.expr(
        "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best.score))"
    )
    return inference_df.join(ranked, "words", "left").select(
        "words",
        F.coalesce("best.code", F.lit(most_frequent_code)).alias("suggested_code"),
        F.coalesce(confidence, F.lit(base_rate)).alias("confidence"),
    )


def _build_filing_features(registry: Registry, cutoff_date: date) -> DataFrame:
    """Build point-in-time features and a missed-report label for each business required to report at the cutoff."""
    cutoff = f"DATE '{cutoff_date}'"
    year_before = f"add_months({cutoff}, -12)"
    year_after = f"add_months({cutoff}, 12)"
    report_stats = (
        registry.filings.where("filing_type = 'annualReport' AND status = 'COMPLETED'")
        .groupBy("business_id")
        .agg(
            *named(
                last_report=f"max(filing_date) FILTER (WHERE filing_date < {cutoff})",
                reports=f"count_if(filing_date < {cutoff})",
                recent=f"count_if(filing_date >= {year_before} AND filing_date < {cutoff})",
                reported=f"bool_or(filing_date >= {cutoff} AND filing_date < {year_after})",
            )
        )
    )
    reporting_businesses = registry.businesses.where(
        f"legal_type IN ('CP', 'BEN') AND founding_date < {cutoff} AND (dissolution_date < {cutoff}) IS NOT TRUE"
    )
    filing_history = extend(
        reporting_businesses.withColumnRenamed("id", "business_id")
        .join(report_stats, "business_id", "left")
        .fillna(0, ["reports", "recent"]),
        silent_days=f"datediff({cutoff}, coalesce(last_report, founding_date))",
        age_years=f"datediff({cutoff}, founding_date) / 365.25D",
        missed="reported IS NOT TRUE",
    )
    features = (
        "ln(1 + silent_days)",
        "least(silent_days / 365.25D, 3)",
        "recent = 0",
        "reports = 0",
        "least((reports + 1) / (age_years + 1), 2)",
        "legal_type = 'CP'",
    )
    vector = array_to_vector(
        F.array(*(F.expr(f"double({feature})") for feature in features))
    )
    return filing_history.select(
        "business_id",
        "silent_days",
        "missed",
        *named(label="double(missed)", features=vector),
    )
