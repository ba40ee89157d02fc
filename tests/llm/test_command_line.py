"""Tests for the corpus job CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from claimstar.llm.__main__ import main
from tests.llm.corpus import read_sample_rows


def test_help_shows_job_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert (
        "jaccard_components Each document's group of near copies: 90% of" in help_text
    )


def test_job_writes_full_result_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    arguments = ["formatted_chats", small_dir, str(tmp_path / "chats")]
    main(arguments)
    turn_counts = pq.read_table(tmp_path / "chats")["n_turns"].to_pylist()
    assert sum(turn_counts) == len(read_sample_rows(small_dir, "conversations"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments)
