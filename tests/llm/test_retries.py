"""Check that writers produce the same output with and without task retries."""

from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from doorstep import task_files
from doorstep.llm import token_files, warc
from doorstep.llm.queries import archived_pages, stored_tokens
from tests.support import assert_same_rows, sample_dir


@pytest.mark.parametrize(
    ("module", "job"), [(warc, archived_pages), (token_files, stored_tokens)]
)
def test_task_retries_do_not_lose_or_duplicate_records(
    spark, tmp_path, monkeypatch, module, job
):
    create_file = task_files.create_file

    @contextmanager
    def flaky_create_file(path):
        """Fail before the file is committed on the first attempt, and after it on the second."""
        attempt = TaskContext.get().attemptNumber()
        with create_file(path) as stream:
            yield stream
            if attempt == 0:
                raise OSError("killed by the test")
        if attempt == 1:
            raise OSError("killed by the test")

    baseline_df = job(spark, sample_dir("sf0.001"))
    monkeypatch.setattr(module, "create_file", flaky_create_file)
    assert_same_rows(job(spark, sample_dir("sf0.001"), str(tmp_path)), baseline_df)
    assert list(tmp_path.glob("_draft-*"))
