"""Session cleaning: numeric casting, null filtering and deduplication.

Each column gets only the checks that its type needs. Besides saving work, this keeps Spark's
generated code for a fifty-column row small enough for the JVM to compile.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

from flowforest.errors import MissingColumnError
from flowforest.functions.numbers import (
    all_of,
    as_double,
    is_finite_number,
    is_number,
    is_present,
    quoted,
)
from flowforest.runtime import create_small_dataframe
from flowforest.schema import (
    ATTACK,
    CLASSES,
    FEATURES,
    STORAGE_FIELDS,
    normalise_column_name,
)

FEATURE_DECIMALS = 3

_Rule = Callable[[str, DataType], str]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` if ``df`` is missing any of ``columns``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"the input is missing the columns: {', '.join(missing)}"
        )


def normalize_sessions(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalise records from any collection to the column names and id that the operators expect.

    Names are lower-cased and their spaces removed; columns whose names then collide are coalesced in
    order. Storage fields not in ``keep`` are dropped, since they would make every record look distinct.
    Records without a ``session_id`` get a hash of their ``_id``, falling back to a hash of their
    content. A string id is cast to a bigint, or hashed if the cast fails.
    """
    sources_by_name: dict[str, list[str]] = {}
    has_unique_names = len({name.lower() for name in records.columns}) == len(
        records.columns
    )
    # Names that differ only in case are ambiguous, so those columns must be referenced by position.
    source_df = (
        records
        if has_unique_names
        else records.toDF(*(f"_{position}" for position in range(len(records.columns))))
    )
    for name, source_name in zip(records.columns, source_df.columns, strict=True):
        sources_by_name.setdefault(normalise_column_name(name), []).append(
            quoted(source_name)
        )
    sessions = _project(
        source_df,
        {
            name: _coalesce_as_string(sources)
            for name, sources in sources_by_name.items()
        },
    )
    if "session_id" not in sources_by_name:
        content_json = f"to_json(struct({', '.join(quoted(name) for name in sources_by_name if name not in STORAGE_FIELDS)}))"
        hash_input = (
            f"IF(_id IS NULL, {content_json}, to_json(struct(_id)))"
            if "_id" in sources_by_name
            else content_json
        )
        # Emit the hash from a generator so the optimizer infers no constraint over all columns; see _project.
        sessions = sessions.selectExpr(
            f"explode(array(xxhash64({hash_input}))) AS session_id", "*"
        )
    elif isinstance(sessions.schema["session_id"].dataType, StringType):
        sessions = _transform_columns(sessions, ["session_id"], _text_as_id)
    return sessions.drop(*(name for name in STORAGE_FIELDS if name not in keep))


def cast_numeric(
    sessions: DataFrame, columns: Sequence[str] = (*FEATURES, "label")
) -> DataFrame:
    """Cast ``columns`` to double, preserving column order. Non-numeric values become null."""
    return _transform_columns(sessions, columns, as_double)


def cast_categorical(sessions: DataFrame, features: Iterable[str]) -> DataFrame:
    """Cast ``features`` to trimmed, lower-case strings. Empty strings are preserved."""
    return _transform_columns(
        sessions, list(features), lambda value, _: f"lower(trim(string({value})))"
    )


def round_features(
    sessions: DataFrame,
    features: Sequence[str] = FEATURES,
    scale: int = FEATURE_DECIMALS,
) -> DataFrame:
    """Round numeric ``features`` half-up using their decimal representation, so 0.5005 becomes 0.501."""
    return _transform_columns(
        sessions, features, partial(_cast_validated_double, scale=scale)
    )


def deduplicate(sessions: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns except ``session_id``, keeping the smallest id.

    The added ``copies`` column counts the rows in each group. Duplicates are partially aggregated
    before the shuffle, so a heavily duplicated session doesn't cause skew.
    """
    dedup_columns = [quoted(name) for name in sessions.columns if name != "session_id"]
    deduplicated_df = sessions.groupBy(*dedup_columns).agg(
        F.min("session_id").alias("session_id"), count("*").alias("copies")
    )
    return deduplicated_df.selectExpr(*map(quoted, sessions.columns), "copies")


def clean(
    sessions: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    rounded: bool = False,
    subset: Sequence[str] | None = None,
) -> DataFrame:
    """Drop sessions with a null, a NaN or a non-numeric feature or label, and cast features and label to double.

    If ``subset`` is given, only those columns, the features and the label are checked. Unlike
    ``dropna``, per-column predicates can be pushed down to the Parquet scan.
    """
    required_columns = sessions.columns if subset is None else subset
    checks = _build_column_exprs(
        sessions, required_columns, is_present
    ) | _build_column_exprs(sessions, [*features, "label"], is_number)
    return cast_numeric(
        _filter_valid_rows(sessions, checks, features, rounded), ["label"]
    )


def filter_trainable(
    sessions: DataFrame, features: Sequence[str] = FEATURES, *, rounded: bool = True
) -> DataFrame:
    """Return the clean sessions usable for training: those labelled 0 or 1, with finite features."""
    checks = _build_column_exprs(
        sessions, sessions.columns, is_present
    ) | _build_column_exprs(sessions, [*features, "label"], is_finite_number)
    checks["label"] = (
        f"{as_double('label', sessions.schema['label'].dataType)} IN {CLASSES}"
    )
    return cast_numeric(
        _filter_valid_rows(sessions, checks, features, rounded), ["label"]
    )


def filter_scorable(
    sessions: DataFrame, features: Sequence[str] = FEATURES, *, rounded: bool = True
) -> DataFrame:
    """Keep sessions whose ``features`` are all finite, casting them to double. Other columns are not checked."""
    return _filter_valid_rows(
        sessions,
        _build_column_exprs(sessions, features, is_finite_number),
        features,
        rounded,
    )


def filter_unscorable(
    sessions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the sessions :func:`filter_scorable` drops, adding the first invalid feature as ``bad_feature``."""
    checks = _build_column_exprs(sessions, features, is_finite_number)
    when_clauses = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{name}'" for name, check in checks.items()
    )
    return sessions.filter(f"({all_of(checks.values())}) IS NOT TRUE").selectExpr(
        "*", f"CASE {when_clauses} END AS bad_feature"
    )


def cleaning_counts(sessions: DataFrame) -> DataFrame:
    """Return one row of session counts: raw, cleaned, deduplicated, and deduplicated after rounding."""
    distinct_df = deduplicate(clean(sessions)).drop("session_id")
    fractional_features = [
        name
        for name in FEATURES
        if not isinstance(sessions.schema[name].dataType, IntegralType)
    ]
    rounded_df = round_features(distinct_df, fractional_features)
    deduplicated_df = rounded_df.groupBy(
        *(quoted(name) for name in distinct_df.columns if name != "copies")
    ).agg(F.sum("copies").alias("copies"), count("*").alias("variants"))
    return deduplicated_df.agg(
        coalesce(F.sum("copies"), lit(0)).alias("complete_rows"),
        coalesce(F.sum("variants"), lit(0)).alias("distinct_rows"),
        count("*").alias("deduplicated_rows"),
    ).select(sessions.agg(count("*")).scalar().alias("raw_rows"), "*")


def count_dropped_rows_by_column(sessions: DataFrame) -> DataFrame:
    """Count the rows that :func:`clean` drops because of each column.

    Counts are reported by cause, for rows where the column is the sole cause, and for attack rows.
    """
    columns = [name for name in sessions.columns if name != "session_id"]
    numeric_columns = {quoted(name) for name in (*FEATURES, "label")}
    null_code, nan_code, unparsable_code = 1, 2, 3

    def build_error_code_sql(value: str, data_type: DataType) -> str:
        when_clauses = [f"WHEN {value} IS NULL THEN {null_code}"]
        if isinstance(data_type, DoubleType | FloatType):
            when_clauses.append(f"WHEN isnan({value}) THEN {nan_code}")
        if isinstance(data_type, StringType) and value in numeric_columns:
            when_clauses.append(
                f"WHEN NOT {is_number(value, data_type)} THEN {unparsable_code}"
            )
        return f"CASE {' '.join(when_clauses)} ELSE 0 END"

    error_codes = sessions.selectExpr(
        "label",
        f"array({', '.join(_build_column_exprs(sessions, columns, build_error_code_sql).values())}) AS faults",
    )
    dropped_counts = (
        error_codes.selectExpr(
            "label", "faults", "size(array_remove(faults, 0)) AS fault_count"
        )
        .selectExpr(
            "label",
            "fault_count",
            "posexplode(IF(fault_count > 0, faults, NULL)) AS (position, fault)",
        )
        .filter("fault > 0")
        .groupBy("position")
        .agg(
            count_if(col("fault") == null_code).alias("null_rows"),
            count_if(col("fault") == nan_code).alias("nan_rows"),
            count_if(col("fault") == unparsable_code).alias("unparsable_rows"),
            count_if(col("fault_count") == 1).alias("sole_cause_rows"),
            count_if(col("label").try_cast("double") == ATTACK).alias("attack_rows"),
        )
    )
    column_names_df = create_small_dataframe(
        sessions.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        column_names_df.join(dropped_counts, "position", "left")
        .drop("position")
        .fillna(0)
    )


def _text_as_id(text: str, _: DataType) -> str:
    return f"IF({text} IS NULL, NULL, coalesce(try_cast({text} AS BIGINT), xxhash64({text})))"


def _coalesce_as_string(sources: Sequence[str]) -> str:
    if len(sources) == 1:
        return sources[0]
    return f"coalesce({', '.join(f'string({source})' for source in sources)})"


def _build_column_exprs(
    df: DataFrame, columns: Sequence[str], rule: _Rule
) -> dict[str, str]:
    """Map each of ``columns`` to the SQL expression that ``rule`` builds for it."""
    require_columns(df, columns)
    column_types = {field.name: field.dataType for field in df.schema}
    return {name: rule(quoted(name), column_types[name]) for name in columns}


def _transform_columns(df: DataFrame, columns: Sequence[str], rule: _Rule) -> DataFrame:
    """Apply ``rule`` to ``columns`` in a single projection."""
    return _project(
        df,
        {name: quoted(name) for name in df.columns}
        | _build_column_exprs(df, columns, rule),
    )


def _project(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Select ``exprs`` under their names, omitting the alias for unchanged columns.

    Constraint propagation copies each constraint for every alias of a column it references. After a
    filter such as ``dropna``, which is one constraint over all columns, forty aliases would produce 2^40.
    """
    return df.selectExpr(
        *(
            expr if expr == quoted(name) else f"{expr} AS {quoted(name)}"
            for name, expr in exprs.items()
        )
    )


def _cast_validated_double(
    value: str, data_type: DataType, scale: int | None = None
) -> str:
    """Build SQL that casts an already validated number to double, rounding it if ``scale`` is given."""
    double_expr = (
        f"try_cast({value} AS DOUBLE)"
        if isinstance(data_type, StringType)
        else as_double(value, data_type)
    )
    return (
        double_expr
        if scale is None or isinstance(data_type, IntegralType)
        else f"round({double_expr}, {scale})"
    )


def _filter_valid_rows(
    sessions: DataFrame,
    checks: Mapping[str, str],
    features: Sequence[str],
    rounded: bool,
) -> DataFrame:
    """Apply all column checks in a single filter and cast ``features`` to double."""
    valid_df = sessions.filter(all_of(checks.values()))
    return (
        round_features(valid_df, features)
        if rounded
        else _transform_columns(valid_df, features, _cast_validated_double)
    )
