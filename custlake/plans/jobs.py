"""Multi-step SQL jobs: run every step, run chosen steps, or run one script.

A job is an ordered list of named steps. A step holds SQL text whose
relations are written as ``{name}`` placeholders, the view it publishes (if
any) and the relations it reads. Values are bound with Spark's ``:name``
parameter markers, never pasted into the text, and only Spark parses SQL.

- :func:`run_all` runs every step in order; a failed step is reported and
  the job continues.
- :func:`run_steps` runs steps chosen by name (trimmed, any case); an
  unknown name fails before anything runs.
- :func:`run_script` runs the whole job as one SQL script; the first
  failing statement stops it and earlier effects stay.
- Without the parameter ``with_view`` no mode publishes a view: each step's DataFrame is
  handed straight to the steps that read it. A script, which is one text, knows its
  results under private names that are gone when it ends.
- :func:`lineage_audit` reports each step's output and inputs with row counts.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")
_LINE = re.compile(r"line (\d+)")
_LOG = logging.getLogger("custlake.jobs")


@dataclass(frozen=True)
class Step:
    name: str
    sql: str
    output: str | None = None
    inputs: tuple[str, ...] = ()
    writes: str | None = None

    def __post_init__(self):
        if not self.name.strip() or " " in self.name.strip():
            raise ValueError(f"step names hold no spaces: {self.name!r}")
        if not self.sql.strip():
            raise ValueError(f"step {self.name} has no SQL")

    def relations(self) -> list[str]:
        return list(dict.fromkeys(_PLACEHOLDER.findall(self.sql)))

    def frame_text(self) -> str:
        """The SQL for DataFrame references: literal braces doubled, placeholders kept."""
        parts = _PLACEHOLDER.split(self.sql)
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append("{" + part + "}")
            else:
                out.append(part.replace("{", "{{").replace("}", "}}"))
        return "".join(out)

    def text(self, names: Mapping[str, str] | None = None) -> str:
        """The SQL with relation placeholders replaced by their session names (``names``, where given)."""
        return _PLACEHOLDER.sub(lambda m: f"`{(names or {}).get(m.group(1), m.group(1))}`", self.sql)


@dataclass
class StepResult:
    step: str
    ok: bool
    output: str | None = None
    inputs: tuple[str, ...] = ()
    error: str | None = None
    frame: DataFrame | None = field(default=None, repr=False)


@dataclass(frozen=True)
class Job:
    name: str
    steps: tuple[Step, ...]

    def find(self, step_name: str) -> list[Step]:
        """All steps with this name (trimmed, any case), in job order."""
        wanted = step_name.strip().upper()
        found = [s for s in self.steps if s.name.strip().upper() == wanted]
        if not found:
            raise ValueError(f"job {self.name} has no step {step_name!r}")
        return found

    def without(self, *names: str) -> "Job":
        drop = {n.upper() for n in names}
        return Job(self.name, tuple(s for s in self.steps if s.name.upper() not in drop))

    def replacing(self, step: Step) -> "Job":
        return Job(self.name, tuple(step if s.name == step.name else s for s in self.steps))


class ScriptError(RuntimeError):
    """A statement of a job script failed; earlier statements keep their effects."""

    def __init__(self, index: int, step: str, cause: Exception):
        super().__init__(f"statement {index} ({step}) failed: {cause}")
        self.index = index
        self.step = step
        self.cause = cause


def _bind(params: Mapping[str, object] | None, sql: str) -> dict[str, object]:
    """Parameters the text uses; a marker without a value fails in Spark."""
    params = dict(params or {})
    return {k: v for k, v in params.items() if re.search(rf":{k}\b", sql)}


def publishes_views(params: Mapping[str, object] | None) -> bool:
    """The switch ``with_view`` of a run; a missing one is off."""
    return bool((params or {}).get("with_view", False))


def run_step(spark: SparkSession, step: Step, params: Mapping[str, object] | None = None,
             with_view: bool = True,
             frames: dict[str, DataFrame] | None = None) -> StepResult:
    """Run one step; failures are returned, never raised."""
    try:
        if with_view or step.output is None:
            text = step.text()
            args = _bind(params, text)
            if step.output is not None:
                spark.sql(f"CREATE OR REPLACE TEMP VIEW `{step.output}` AS {text}", args=args)
                frame = spark.table(step.output)
            else:
                frame = spark.sql(text, args=args)
        else:
            # Inputs are handed over as DataFrame references; PySpark binds
            # them under generated names only while the statement is analysed.
            frames = frames if frames is not None else {}
            refs = {name: frames[name] if name in frames else spark.table(name)
                    for name in step.relations()}
            text = step.frame_text()
            frame = spark.sql(text, args=_bind(params, text), **refs)
            frames[step.output] = frame
        return StepResult(step.name, True, step.output if with_view else None,
                          step.inputs, frame=frame)
    except Exception as err:  # a failed step is reported to the caller
        return StepResult(step.name, False, step.output, step.inputs, error=str(err))


def run_all(spark: SparkSession, job: Job, params: Mapping[str, object] | None = None,
            skip: Iterable[str] = ()) -> list[StepResult]:
    """Run every step in order, continuing past failures; return each step's status.

    Views are published only if the parameter ``with_view`` is true.
    """
    with_view = publishes_views(params)
    skipped = {s.upper() for s in skip}
    frames: dict[str, DataFrame] = {}
    results = []
    for step in job.steps:
        if step.name.upper() in skipped:
            continue
        if not with_view and step.output is None and step.writes is None and \
                step.sql.lstrip().upper().startswith("DROP"):
            continue
        results.append(run_step(spark, step, params, with_view, frames))
    return results


def run_steps(spark: SparkSession, job: Job, names: Sequence[str],
              params: Mapping[str, object] | None = None,
              frames: dict[str, DataFrame] | None = None) -> list[StepResult]:
    """Run the named steps in the caller's order; every step of a repeated name runs.

    Views are published only if the parameter ``with_view`` is true. Otherwise
    ``frames`` keeps the results by name, for steps that a later call runs.
    """
    chosen = [step for name in names for step in job.find(name)]
    frames = {} if frames is None else frames
    return [run_step(spark, step, params, publishes_views(params), frames) for step in chosen]


#: Session variable that holds the number of the script statement being run.
_RUNNING = "custlake_running_statement"


def script_text(job: Job, names: Mapping[str, str] | None = None) -> tuple[str, list[tuple[int, int, str]]]:
    """The job as one ``BEGIN ... END`` script and each statement's line span.

    ``names`` gives other session names for relations of the job.
    """
    lines = ["BEGIN"]
    spans = []
    for step in job.steps:
        text = step.text(names).strip().rstrip(";")
        if step.output is not None:
            text = f"CREATE OR REPLACE TEMP VIEW `{(names or {}).get(step.output, step.output)}` AS\n{text}"
        lines.append(f"SET {_RUNNING} = {len(spans) + 1};")
        first = len(lines) + 1
        lines.extend(text.splitlines())
        lines[-1] = lines[-1] + ";"
        spans.append((first, len(lines), step.name))
    lines.append("END")
    return "\n".join(lines), spans


def run_script(spark: SparkSession, job: Job, params: Mapping[str, object] | None = None) -> DataFrame | None:
    """Run the whole job as one SQL script with bound parameters; return its last output.

    Views are published only if the parameter ``with_view`` is true. A job
    without statements raises ``ValueError``. On a failing statement the script
    stops, :class:`ScriptError` names that statement (1-based) and earlier
    statements keep their effects.
    """
    if not job.steps:
        raise ValueError(f"job {job.name} has no statements to run")
    outputs = list(dict.fromkeys(step.output for step in job.steps if step.output is not None))
    run = uuid.uuid4().hex
    names = {name: name if publishes_views(params) else f"_{run}_{name}" for name in outputs}
    try:
        _run_statements(spark, *script_text(job, names), params)
        return spark.table(names[outputs[-1]]) if outputs else None
    finally:
        if not publishes_views(params):
            for name in names.values():
                spark.catalog.dropTempView(name)


def _run_statements(spark: SparkSession, text: str, spans: list[tuple[int, int, str]],
                    params: Mapping[str, object] | None) -> None:
    spark.sql(f"DECLARE OR REPLACE VARIABLE {_RUNNING} INT DEFAULT 0")
    try:
        spark.sql(text, args=_bind(params, text))
    except Exception as err:
        running = spark.sql(f"SELECT {_RUNNING}").first()[0]
        if running:
            raise ScriptError(running, spans[running - 1][2], err) from err
        # The script did not start: find the statement that could not be parsed.
        match = _LINE.search(str(err))
        line = int(match.group(1)) if match else None
        for index, (first, last, name) in enumerate(spans, start=1):
            if line is not None and first <= line <= last:
                raise ScriptError(index, name, err) from err
        raise ScriptError(0, "unknown", err) from err


def run_script_text(spark: SparkSession, text: str,
                    params: Mapping[str, object] | None = None) -> None:
    """Run SQL statements (each ending in ``;``) as one script; blank text is an error."""
    if not text.strip() or not text.strip().strip(";").strip():
        raise ValueError("the script is blank")
    script = text if text.lstrip().upper().startswith("BEGIN") else f"BEGIN\n{text}\nEND"
    spark.sql(script, args=_bind(params, script))


def report_lines(results: Sequence[StepResult]) -> list[str]:
    """One line per step: status, published output and the relations it read."""
    lines = []
    for r in results:
        status = "ok" if r.ok else f"failed: {r.error.splitlines()[0] if r.error else ''}"
        flow = f" {r.output} <- {', '.join(r.inputs) or '-'}" if r.output else ""
        lines.append(f"{r.step}: {status}{flow}")
    return lines


def log_report(results: Sequence[StepResult]) -> None:
    """Log each step's status and lineage at INFO (failures at WARNING)."""
    for r, line in zip(results, report_lines(results)):
        _LOG.log(logging.INFO if r.ok else logging.WARNING, line)


def lineage_edges(results: Sequence[StepResult]) -> list[tuple[str, str, str]]:
    """``(step, output, input)`` of each successful step that published an output."""
    return [(r.step, r.output, source) for r in results if r.ok and r.output
            for source in r.inputs]


def lineage_audit(spark: SparkSession, results: Sequence[StepResult]) -> DataFrame:
    """Per (step, input) edge: output and input relations with full row counts.

    Each relation is counted once; the counts are gathered in one combined
    plan and joined to the edge list.
    """
    edges = lineage_edges(results)
    relations = sorted({r for _, out, inp in edges for r in (out, inp)})
    counts = None
    for rel in relations:
        one = spark.table(rel).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(rel).alias("relation"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    edge_df = spark.createDataFrame(edges, "step string, output string, input string")
    if counts is None:
        return edge_df.select("*", F.lit(None).cast("bigint").alias("input_rows"),
                              F.lit(None).cast("bigint").alias("output_rows"))
    ins = counts.select(F.col("relation").alias("input"), F.col("rows").alias("input_rows"))
    outs = counts.select(F.col("relation").alias("output"), F.col("rows").alias("output_rows"))
    return edge_df.join(F.broadcast(ins), "input").join(F.broadcast(outs), "output").select(
        "step", "output", "input", "input_rows", "output_rows")
