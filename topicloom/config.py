"""Settings of a topic-model run and the rules that make a setting valid."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace
from typing import Optional

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cap Spark's CountVectorizer applies when no vocabulary size is given.
DEFAULT_VOCAB_CAP = 262_144


@dataclass(frozen=True)
class RunConfig:
    """One topic-model run. Defaults are the baseline run.

    ``max_df`` is recorded with the run; it only prunes the vocabulary when
    ``apply_max_df`` is true, since the baseline job never applied it.
    """

    hdfs_path: str = ""
    output_dir: str = ""
    min_text_length: int = 100
    max_text_length: int = 50_000
    min_tokens: int = 15
    num_topics: int = 20
    max_iterations: int = 25
    vocab_size: Optional[int] = 25_000
    min_df: int = 5
    max_df: Optional[float] = 0.85
    terms_per_topic: int = 15
    seed: int = 42
    subsampling_rate: float = 0.05
    learning_decay: float = 0.51
    learning_offset: float = 1024.0
    optimize_doc_concentration: bool = True
    min_token_length: int = 3
    max_token_length: int = 20
    apply_max_df: bool = False
    site_ids: Optional[tuple[int, ...]] = field(default=None)

    @property
    def vocab_cap(self) -> int:
        return DEFAULT_VOCAB_CAP if self.vocab_size is None else int(self.vocab_size)

    @property
    def effective_max_df(self) -> Optional[float]:
        return self.max_df if self.apply_max_df else None

    def with_paths(self, hdfs_path: str, output_dir: str) -> "RunConfig":
        return replace(self, hdfs_path=hdfs_path, output_dir=output_dir)

    def record(self) -> dict:
        """The twelve settings reported with every run, under their usual names."""
        d = asdict(self)
        keys = ["hdfs_path", "output_dir", "min_text_length", "max_text_length",
                "min_tokens", "num_topics", "max_iterations", "vocab_size", "min_df",
                "max_df", "terms_per_topic", "seed"]
        return {k: d[k] for k in keys}

    def validate(self) -> None:
        reason = first_failed_rule(self)
        if reason is not None:
            raise ValueError(f"invalid run setting: {reason}")


BASELINE = RunConfig()

# Validity rules of a run setting, in the order they are checked; the name
# of the first rule that fails is the reason a setting is rejected.
RULES: list[tuple[str, str]] = [
    ("num_topics", "num_topics >= 2"),
    ("max_iterations", "max_iterations >= 1"),
    ("terms_per_topic", "terms_per_topic >= 1"),
    ("text_length", "min_text_length <= max_text_length"),
    ("min_df", "min_df >= 1"),
    ("max_df", "max_df IS NULL OR (max_df > 0 AND max_df <= 1)"),
    ("subsampling_rate", "subsampling_rate > 0 AND subsampling_rate <= 1"),
    ("vocab_size", "vocab_size IS NULL OR vocab_size >= 1"),
    ("min_tokens", "min_tokens >= 0"),
]


def first_failed_rule(cfg: RunConfig) -> Optional[str]:
    checks = [
        ("num_topics", cfg.num_topics >= 2),
        ("max_iterations", cfg.max_iterations >= 1),
        ("terms_per_topic", cfg.terms_per_topic >= 1),
        ("text_length", cfg.min_text_length <= cfg.max_text_length),
        ("min_df", cfg.min_df >= 1),
        ("max_df", cfg.max_df is None or 0 < cfg.max_df <= 1),
        ("subsampling_rate", 0 < cfg.subsampling_rate <= 1),
        ("vocab_size", cfg.vocab_size is None or cfg.vocab_size >= 1),
        ("min_tokens", cfg.min_tokens >= 0),
    ]
    for name, ok in checks:
        if not ok:
            return name
    return None


def rejection_reason() -> Column:
    """SQL form of the rules over a table of settings: first failed rule or null."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(RULES):
        expr = F.when(~F.coalesce(F.expr(cond), F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def from_row(row) -> RunConfig:
    """RunConfig from one row of a stored settings table."""
    d = row.asDict()
    return RunConfig(
        min_text_length=d["min_text_length"], max_text_length=d["max_text_length"],
        min_tokens=d["min_tokens"], num_topics=d["num_topics"],
        max_iterations=d["max_iterations"], vocab_size=d.get("vocab_size"),
        min_df=d["min_df"], max_df=d.get("max_df"), terms_per_topic=d["terms_per_topic"],
        seed=d["seed"], subsampling_rate=d["subsampling_rate"],
        site_ids=tuple(d["site_ids"]) if d.get("site_ids") is not None else None,
    )
