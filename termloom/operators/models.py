"""Count-based classifiers with leave-one-out prediction.

Each model is a table of counts. Subtracting a code's own contribution gives exactly the model trained
without it, so every prediction is out of sample after one training pass, with no cross-validation folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions import ndc
from termloom.functions.text import words
from termloom.operators.drugs import count_records_by_ndc, get_ten_digit_codes
from termloom.operators.joins import skew_join, materialize_if_large
from termloom.operators.links import HAS_CODE, get_standard_links
from termloom.sources.schemas import CODE
from termloom.sources.scratch import materialize

# Each word yields three highly correlated features, so scores are scaled down to avoid overconfidence.
FEATURES_PER_WORD = 3
# Scores are summed as fixed-point integers because floating-point addition is order-dependent.
SCORE_SCALE = 1_000_000

# Prefix lengths at which layouts are counted: overall, and by four- and five-digit labeler code.
LABELER_PREFIX_LENGTHS = (0, 4, 5)


def predict_domains(
    local_codes: DataFrame, mappings: DataFrame, concept: DataFrame
) -> DataFrame:
    """Predict each code's domain, and include its ``known_domain`` if all its standard targets share one.

    The model is naive Bayes, smoothed in proportion to each domain's prior. Its features are the
    code's vocabulary and the words of its descriptions, along with their prefixes and suffixes.
    """
    labels = (
        get_standard_links(mappings, concept, "domain_id")
        .groupBy(*CODE)
        .agg(
            F.expr(
                "if(min(domain_id) = max(domain_id), min(domain_id), NULL) AS known_domain"
            )
        )
    )
    valid_codes = local_codes.filter(HAS_CODE)
    features = materialize(
        _extract_features(skew_join(valid_codes, labels, CODE, "left"))
    )
    codes = features.filter("feature = 0").drop("feature")
    code_features = features.filter("feature != 0")
    # The data model defines a small, fixed set of domains, so their counts fit in a single map value.
    domain_counts = (
        codes.filter("known_domain IS NOT NULL").groupBy("known_domain").count()
    )
    domain_count_map = domain_counts.selectExpr(
        "map_from_entries(collect_list(struct(known_domain, count)))"
    ).scalar()
    feature_counts = (
        code_features.filter("known_domain IS NOT NULL")
        .groupBy("feature", F.expr("known_domain AS domain"))
        .count()
    )
    prior_rows = codes.withColumn("sizes", domain_count_map).selectExpr(
        *codes.columns, "explode(map_keys(sizes)) AS domain"
    )
    held_out_sql = "if(known_domain <=> domain, 1, 0)"
    prior_sql = f"(sizes[domain] - {held_out_sql}) / (labelled - if(known_domain IS NULL, 0, 1))"
    log_score_sql = f"if(count IS NULL, ln({prior_sql}), ln(1 + (count - {held_out_sql}) / ({prior_sql})) / {FEATURES_PER_WORD})"
    predictions = (
        skew_join(code_features, materialize_if_large(feature_counts), "feature")
        .unionByName(prior_rows, allowMissingColumns=True)
        .withColumns(
            {
                "sizes": domain_count_map,
                "labelled": domain_counts.selectExpr("sum(count)").scalar(),
            }
        )
        .filter(f"coalesce(count, sizes[domain]) > {held_out_sql}")
        .groupBy(*CODE, "domain")
        .agg(
            F.expr(
                f"sum(({log_score_sql} * {SCORE_SCALE})::bigint) / {SCORE_SCALE} AS score"
            )
        )
        .selectExpr(
            "*",
            f"exp(score - max(score) OVER (PARTITION BY {', '.join(CODE)})) AS odds",
        )
        .groupBy(*CODE)
        .agg(
            F.expr("min(domain) FILTER (WHERE odds = 1) AS predicted_domain"),
            F.expr("round(1 / sum(odds), 6) AS confidence"),
        )
    )
    return codes.join(predictions, CODE, "left")


def _extract_features(codes: DataFrame) -> DataFrame:
    """Return each code's distinct hashed features. Feature 0 is a sentinel for the code and is never joined on."""
    word_features_sql = "array(xxhash64(word), xxhash64('start', left(word, 4)), xxhash64('end', right(word, 4)))"
    code_features_sql = "array(0L, xxhash64('vocabulary', source_vocabulary_id))"
    features_sql = f"concat({code_features_sql}, flatten(transform(coalesce(words, array()), word -> {word_features_sql})))"
    tokenized = codes.withColumn("words", words("source_code_description"))
    return tokenized.selectExpr(
        *CODE, "known_domain", f"explode({features_sql}) AS feature"
    ).distinct()


def predict_ndc_layouts(records: DataFrame) -> DataFrame:
    """Predict each ten-digit NDC's layout from its labeler, and include the observed layout if unambiguous.

    Layouts of hyphenated codes are counted by prefix. Each longer prefix refines the estimate from
    the shorter one, so an unknown labeler falls back to the most common layout overall.
    """
    layouts = {
        f"layout_{index}": layout for index, layout in enumerate(ndc.ZERO_PAD_POSITIONS)
    }
    examples = (
        count_records_by_ndc(records)
        .filter(F.col("ndc_format").isin(*layouts.values()))
        .groupBy(F.expr("replace(ndc, '-', '') AS ndc"))
        .agg(
            *(
                F.expr(f"max(if(ndc_format = '{layout}', 1, 0)) AS {name}")
                for name, layout in layouts.items()
            )
        )
    )
    prefixes_sql = ", ".join(
        f"left(ndc, {prefix_length})" for prefix_length in LABELER_PREFIX_LENGTHS
    )
    # Safe to broadcast: at most 1 + 10^4 + 10^5 rows, regardless of the number of records.
    prefix_counts = F.broadcast(
        examples.selectExpr(f"explode(array({prefixes_sql})) AS prefix", *layouts)
        .groupBy("prefix")
        .agg(*(F.expr(f"sum({name}) AS all_{name}") for name in layouts))
    )
    codes = (
        get_ten_digit_codes(records)
        .join(examples, "ndc", "left")
        .fillna(0, list(layouts))
    )
    codes = codes.withColumns(
        {f"chance_{name}": F.lit(1 / len(layouts)) for name in layouts}
    )
    leave_one_out_counts = {
        name: f"(coalesce(all_{name}, 0) - {name})" for name in layouts
    }
    total_sql = " + ".join(leave_one_out_counts.values())
    posteriors = {
        f"chance_{name}": F.expr(
            f"({leave_one_out_counts[name]} + chance_{name}) / ({total_sql} + 1)"
        )
        for name in layouts
    }
    for prefix_length in LABELER_PREFIX_LENGTHS:
        with_counts = codes.selectExpr(
            "*", f"left(ndc, {prefix_length}) AS prefix"
        ).join(prefix_counts, "prefix", "left")
        codes = with_counts.withColumns(posteriors).selectExpr(*codes.columns)
    observed_cases_sql = " ".join(
        f"WHEN {name} = 1 THEN '{layout}'" for name, layout in layouts.items()
    )
    candidates = (
        F.struct(
            F.expr(f"chance_{name} AS chance"),
            F.expr(f"'{layout}' AS layout"),
            ndc.pad_to_ndc11("ndc", layout).alias("code"),
        )
        for name, layout in layouts.items()
    )
    return codes.withColumn("best", F.greatest(*candidates)).selectExpr(
        "ndc",
        "record_count",
        f"CASE WHEN {' + '.join(layouts)} != 1 THEN NULL {observed_cases_sql} END AS seen_format",
        "best.layout AS predicted_format",
        "best.chance AS confidence",
        "best.code AS ndc11",
    )
