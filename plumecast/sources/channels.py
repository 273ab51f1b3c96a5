"""Parse the trainer's JSON Lines records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, transform, when

from plumecast.functions.documents import parse_json_object_lenient
from plumecast.functions.text import parse_iso_timestamp

# Supported JSON key names for (covariates, categories), in order of precedence.
KEY_STYLES = {
    "short_keys": ("dynamic_feat", "cat"),
    "long_keys": ("feat_dynamic_real", "feat_static_cat"),
}


def parse_records(lines: DataFrame) -> DataFrame:
    """Replace the JSON column `line` with its parsed fields, accepting either key style.

    Adds `readable`, `start`, `targets`, `dynamic_feat` and `cat`. Missing covariates and categories default to
    empty arrays. Array elements that are not finite numbers parse as null, NaN or infinity. Check `readable`
    inside column expressions, because filtering on it makes Spark parse each line again.
    """
    schema_fields = ["start string", "target array<double>"]
    for covariate_key, category_key in KEY_STYLES.values():
        schema_fields += [
            f"{covariate_key} array<array<double>>",
            f"{category_key} array<double>",
        ]
    record = col("record")

    def resolve_field(preferred_key: str, fallback_key: str) -> Column:
        preferred_missing = ~col("line").rlike(rf'"{preferred_key}"\s*:')
        return coalesce(
            record[preferred_key],
            when(preferred_missing, record[fallback_key]),
            array(),
        )

    covariate_keys, category_keys = zip(*KEY_STYLES.values())
    start = parse_iso_timestamp(record["start"])
    return lines.withColumn(
        "record", parse_json_object_lenient(col("line"), ", ".join(schema_fields))
    ).select(
        *(name for name in lines.columns if name != "line"),
        (start.isNotNull() & record["target"].isNotNull()).alias("readable"),
        start.alias("start"),
        record["target"].alias("targets"),
        resolve_field(*covariate_keys).alias("dynamic_feat"),
        transform(
            resolve_field(*category_keys), lambda value: value.try_cast("int")
        ).alias("cat"),
    )
