"""Link tool calls to their results, order them by their dependencies and write canonical JSON.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, an array of
``id``, ``name`` and ``arguments`` (a JSON string). A result has the role ``tool`` and its call's id
in ``tool_call_id``. An argument ``"${id}"`` or ``"${id.field}"`` references another call's result.

Canonical JSON has sorted keys at every depth, no whitespace and no trailing zeros in decimals.
Only quotes, backslashes and control characters are escaped, with uppercase hexadecimal digits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.chat.schemas import find_schema_violations
from tripmill.llm.groups import find_hot_keys, with_group_aggregates
from tripmill.operators.joins import join_lookup, salt_hot_keys
from tripmill.runtime import stage_as_parquet

TURNS_PER_PART = 4096
CALL_REFERENCE_PATTERN = r"\$\{([^.}\"]+)[^}\"]*\}"

_MESSAGE_TYPES = {
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per conversation event: ``conv_id``, ``place``, ``json`` and ``problems``.

    ``tools`` has ``name`` and ``parameters``, a JSON Schema string. Sorting by ``place`` gives a
    topological order. A message's calls are grouped into waves (dependency levels), so each call
    follows those it references. Each result follows its call's wave, regardless of input order.

    No events are dropped. An unmatched call has a null ``json``, and an unmatched result keeps its
    own turn. If calls or results share an id, only the first of each is linked. Null ids never
    match. All of these cases are reported in ``problems``, as are unknown tools, invalid arguments,
    dangling references and cycles, whose calls are ordered last. Duplicate rows produce identical
    events, ties in ``turn`` are broken by a hash, and extra columns are ignored.
    """
    input_columns = {name.lower() for name in messages.columns}
    fields = [
        (F.col(name) if name in input_columns else F.lit(None).cast(data_type)).alias(
            name
        )
        for name, data_type in _MESSAGE_TYPES.items()
    ]
    messages = messages.select("conv_id", *fields).withColumns(
        {
            "turn": F.col("turn").cast("long"),
            "tie": F.xxhash64(F.to_json(F.struct("*"))),
        }
    )
    is_result = F.col("role").eqNullSafe("tool")
    non_results_df = messages.filter(~is_result).withColumn(
        "calls", _parse_tool_calls(F.col("tool_calls"))
    )
    waves_df = non_results_df.select(
        "*",
        F.posexplode(_group_calls_topologically(F.col("calls"))).alias(
            "wave_no", "wave"
        ),
    )
    message_events_df = waves_df.select(
        "conv_id",
        _place(F.col("wave_no"), F.lit(-1)).alias("place"),
        _message_json().alias("json"),
        _failed_check_names(
            {"missing_turn": F.isnull("turn"), "missing_role": F.isnull("role")}
        ),
    )
    calls = waves_df.select(
        "*", F.inline("wave.calls"), F.col("wave.is_cyclic")
    ).select(
        *("conv_id", "id", "name", "arguments", "is_json", "needs", "is_cyclic"),
        _place(F.col("wave_no"), F.col("no")).alias("place"),
    )
    results = messages.filter(is_result).select(
        "conv_id",
        F.col("tool_call_id").alias("id"),
        "text",
        _place(F.lit(0), F.lit(0)).alias("place"),
    )
    return message_events_df.unionByName(
        _match_calls_to_results(
            _validate_tool_calls(_deduplicate_and_add_key(calls), tools),
            _deduplicate_and_add_key(results),
        )
    )


def transcripts(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate events by conversation and ``part`` into ordered ``json`` and their ``problems``.

    A part covers ``turns_per_part`` turn numbers, which bounds record size for long conversations.
    Messages with a null turn go into a null part, and those with a null ``conv_id`` form one
    conversation. A part that is oversized because of tied turns is split into pieces by hash.
    Identical events are deduplicated.
    """
    part = F.floor(F.col("place.turn") / turns_per_part).alias("part")
    events = stage_as_parquet(events.withColumn("key", F.struct("conv_id", part)))
    hot_key_threshold = 4 * turns_per_part
    n_pieces = F.coalesce(F.ceil(F.col("crowd_rows") / hot_key_threshold), F.lit(1))
    sorted_events = F.array_sort(F.collect_set(F.struct("place", "json", "problems")))
    messages = F.array_compact("events.json")
    return (
        events.join(
            find_hot_keys(events, ["key"], above=hot_key_threshold), "key", "left"
        )
        .groupBy("key", F.pmod("place.tie", n_pieces).alias("piece"))
        .agg(sorted_events.alias("events"))
        .select(
            *("key.*", "piece", F.size(messages).cast("long").alias("n_messages")),
            F.format_string('{"messages":[%s]}', F.array_join(messages, ",")).alias(
                "json"
            ),
            F.flatten("events.problems").alias("problems"),
        )
    )


def _place(wave_index: Column, call_index: Column) -> Column:
    return F.struct("turn", "tie", wave_index.alias("wave"), call_index.alias("no"))


def _failed_check_names(failure_conditions: dict[str, Column]) -> Column:
    names = (F.when(condition, name) for name, condition in failure_conditions.items())
    return F.array_compact(F.array(*names)).alias("problems")


def _parse_tool_calls(calls: Column) -> Column:
    """Canonicalize call arguments and extract referenced ids. Malformed JSON becomes a string."""

    def parse_call(call: Column, index: Column) -> Column:
        canonical = F.to_json(F.try_parse_json(call["arguments"]))
        quoted = F.to_json(call["arguments"].cast("variant"))
        dependency_ids = F.regexp_extract_all(
            F.coalesce(canonical, F.lit("")), F.lit(f'"{CALL_REFERENCE_PATTERN}"')
        )
        return F.struct(
            *(index.alias("no"), call["id"].alias("id"), call["name"].alias("name")),
            F.coalesce(canonical, quoted, F.lit("null")).alias("arguments"),
            canonical.isNotNull().alias("is_json"),
            F.array_distinct(dependency_ids).alias("needs"),
        )

    return F.transform(F.coalesce(calls, F.array()), parse_call)


def _group_calls_topologically(calls: Column) -> Column:
    """Group calls with Kahn's algorithm: each wave holds those with no pending dependencies."""

    def make_wave(wave_calls: Column, is_cyclic: Column) -> Column:
        return F.struct(wave_calls.alias("calls"), is_cyclic.alias("is_cyclic"))

    def schedule_next_wave(state: Column, _: Column) -> Column:
        pending_ids = F.array_compact(state.waiting["id"])
        ready_calls = F.filter(
            state.waiting, lambda call: ~F.arrays_overlap(call.needs, pending_ids)
        )
        has_cycle = F.size(ready_calls) == 0
        scheduled_calls = F.when(has_cycle, state.waiting).otherwise(ready_calls)
        waves = F.array_append(state.done, make_wave(scheduled_calls, has_cycle)).alias(
            "done"
        )
        next_state = F.struct(
            F.array_except(state.waiting, scheduled_calls).alias("waiting"), waves
        )
        return F.when(F.size(state.waiting) == 0, state).otherwise(next_state)

    single_wave = F.array(make_wave(calls, F.lit(False)))
    initial_state = F.struct(
        calls.alias("waiting"), F.slice(single_wave, 1, 0).alias("done")
    )
    return F.when(F.size(calls) == 0, single_wave).otherwise(
        F.aggregate(calls, initial_state, schedule_next_wave).done
    )


def _message_json() -> Column:
    def format_call(call: Column) -> Column:
        arguments = F.parse_json(call["arguments"]).alias("arguments")
        return F.struct(arguments, call["id"].alias("id"), call["name"].alias("name"))

    base_fields = [
        F.when(F.col("wave_no") == 0, F.col("text")).alias("content"),
        "role",
    ]
    message_with_calls = F.struct(
        *base_fields, F.transform("wave.calls", format_call).alias("tool_calls")
    )
    return F.when(
        F.size("wave.calls") > 0, F.to_json(message_with_calls, _KEEP_NULLS_OPTIONS)
    ).otherwise(F.to_json(F.struct(*base_fields), _KEEP_NULLS_OPTIONS))


def _deduplicate_and_add_key(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a unique join ``key``. Only the first row per id can match."""
    df = stage_as_parquet(df.distinct().withColumn("owner", F.struct("conv_id", "id")))
    with_first_df = with_group_aggregates(df, ["owner"], "place", first=F.min("place"))
    disambiguator = F.when(
        (F.col("place") != F.col("first")) | F.isnull("id"), F.col("place")
    )
    join_key = F.struct("owner", disambiguator.alias("surplus"))
    return with_first_df.withColumn("key", join_key).drop(
        "conv_id", "id", "owner", "first"
    )


def _validate_tool_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call and return its ``key``, ``place`` and ``problems``."""
    calls = stage_as_parquet(calls.withColumn("tool", F.struct("name")))
    known_tools_df = tools.groupBy(F.struct("name").alias("tool")).agg(
        F.min(F.coalesce("parameters", F.lit("{}"))).alias("schema")
    )
    schemas_df = calls.select("tool").distinct().join(known_tools_df, "tool", "left")

    references_df = calls.select(
        "key", "place", F.explode("needs").alias("id")
    ).withColumn("owner", F.struct("key.owner.conv_id", "id"))
    call_positions_df = calls.filter("key.surplus IS NULL").select(
        "key.owner", F.col("place").alias("issued")
    )
    references_df, call_positions_df = salt_hot_keys(
        references_df, call_positions_df, ["owner"], "place"
    )
    dangling_df = (
        references_df.join(call_positions_df, ["owner", "salt"], "left")
        .filter("issued IS NULL OR issued >= place")
        .select("key", F.lit(True).alias("is_dangling"))
        .distinct()
    )
    failure_conditions = {
        "unknown_tool": F.isnull("schema"),
        "malformed_arguments": ~F.col("is_json"),
        "cycle": F.col("is_cyclic"),
        "dangling_reference": F.col("is_dangling") & ~F.col("is_cyclic"),
    }
    violations = find_schema_violations(
        F.parse_json("arguments"), F.col("schema"), f"^{CALL_REFERENCE_PATTERN}$"
    )
    problems = F.concat(
        _failed_check_names(failure_conditions),
        F.coalesce(F.when(F.col("is_json"), violations), F.array()),
    )
    return (
        join_lookup(calls, schemas_df, ["tool"], "key")
        .join(dangling_df, "key", "left")
        .select("key", "place", problems.alias("problems"))
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Full outer join calls to results, returning one event per call or unmatched result."""
    joined_df = calls.hint("shuffle_hash").join(
        results.withColumnRenamed("place", "own"), "key", "full"
    )
    call_id = F.col("key.owner.id")
    has_result = F.isnotnull("own")
    fields = {"content": F.col("text"), "role": F.lit("tool"), "tool_call_id": call_id}
    message = F.struct(*(value.alias(name) for name, value in fields.items()))
    failure_conditions = {
        "missing_id": call_id.isNull(),
        "repeated_id": call_id.isNotNull() & F.isnotnull("key.surplus"),
        "no_result": ~has_result,
        "no_call": F.isnull("place"),
    }
    problems = F.concat(
        _failed_check_names(failure_conditions), F.coalesce("problems", F.array())
    )
    return joined_df.select(
        "key.owner.conv_id",
        F.coalesce("place", "own").alias("place"),
        F.when(has_result, F.to_json(message, _KEEP_NULLS_OPTIONS)).alias("json"),
        F.transform(problems, lambda problem: F.concat_ws(" ", call_id, problem)).alias(
            "problems"
        ),
    )
