"""Write bars as named CSV datasets in the same format as landed bar files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.constants import BAR_FILE_HEADER
from barcast.functions.times import truncate_to_day
from barcast.sinks.tables import VersionLog

# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_BY_SPARK = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

# File systems limit names to 255 bytes, and the "dataset=" prefix uses 8.
_MAX_NAME_LENGTH = 247


def _percent_encode(text: Column, pattern: str) -> Column:
    def encode_char(char: Column) -> Column:
        return F.when(
            char.rlike(pattern), F.regexp_replace(F.hex(char), "..", "%$0")
        ).otherwise(char)

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), encode_char), ""
    )


def sanitize_dataset_name(name: Column) -> Column:
    """Make a dataset name safe for any file system.

    Non-ASCII characters are percent-encoded. Names too long for a directory are truncated and suffixed with a hash.
    """
    encoded_name = _percent_encode(name, r"[^\x01-\x7f]|%")
    is_within_limit = (
        F.length(_percent_encode(encoded_name, _ESCAPED_BY_SPARK)) <= _MAX_NAME_LENGTH
    )
    return F.when(is_within_limit, encoded_name).otherwise(
        F.concat_ws("~", F.substring(encoded_name, 1, 60), F.sha2(name, 256))
    )


def dataset_path(version_dir: str, dataset: Column) -> Column:
    """Return the partition path of a dataset written by :func:`write_bar_datasets`."""
    return F.concat(
        F.lit(f"{version_dir}/dataset="), _percent_encode(dataset, _ESCAPED_BY_SPARK)
    )


def write_bar_datasets(
    target: VersionLog, bars_df: DataFrame, empty_datasets_df: DataFrame
) -> str:
    """Write a new version, partitioned into ``dataset=<name>`` directories, and return its path.

    A large dataset spans several files, each with a header; reading them in file name order preserves ``pos`` order.
    Each dataset in ``empty_datasets_df`` gets a header-only file.
    """
    day = truncate_to_day("bar_time")
    bar_time = F.col("bar_time")
    formatted_date = F.when(
        bar_time == day.cast("timestamp_ntz"), day.cast("string")
    ).otherwise(bar_time.cast("string"))
    # Range-partition on a hash of the name to mix large and small datasets, balancing file creation across tasks.
    output_df = (
        bars_df.repartitionByRange(F.xxhash64("dataset"), "pos")
        .sortWithinPartitions("dataset", "pos")
        .withColumn("bar_date", formatted_date)
        .select(
            "dataset",
            *(
                F.col(column).alias(name)
                for name, (column, _) in BAR_FILE_HEADER.items()
            ),
        )
    )
    headers_df = empty_datasets_df.select(
        "dataset", *(F.lit(name).alias(name) for name in BAR_FILE_HEADER)
    )
    with target.new_version(output_df.schema, "csv") as version_dir:
        output_df.write.partitionBy("dataset").csv(version_dir, header=True)
        headers_df.write.partitionBy("dataset").csv(version_dir, mode="append")
    return version_dir
