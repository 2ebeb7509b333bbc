"""Jobs for tables of requests, stored splits, raw files, emails and look-back features,
against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from inkpulse.operators import propensity
from inkpulse.plans import campaigns, jobs

from .conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def test_one_split_is_replaced_or_appended_to(spark, tmp_path):
    path, root = data_dir("odd"), str(tmp_path)
    n = jobs.impression_events(spark, path).where("split = 'dev'").count()

    def write(split, mode="replace"):
        return tuple(campaigns.write_events(spark, path, split, mode, root).first())

    assert write("dev") == write("dev") == ("dev", n, n)
    train = write("train")
    assert write("dev", "append") == ("dev", n, 2 * n) and write("nowhere") == ("nowhere", 0, 0)
    with pytest.raises(ValueError):
        write("dev", "merge")
    assert write("dev") == ("dev", n, n) and write("train", "append")[2] == 2 * train[1]
    campaigns.ingest_impression_logs(spark, path, store_dir=root)
    counts = {r.split: r for r in campaigns.ingest_counts(spark, path, root).collect()}
    assert counts["dev"].rows_written == counts["dev"].rows_stored == n


def test_raw_files_load_whole_or_not_at_all(spark, tmp_path):
    """Made-up lines with quotes, backslashes and blanks that must stay as they are."""
    news = {"train": ['N1\tnews\tx\t "A\\" title \ta\tu\t\t', "N2\t\tx\t\ta\tu"], "dev": ["N1\tsport\tx\tlater\ta\tu\t\t"]}
    log = {
        "train": ["1\tU1\t3/2/2026 9:05:00 AM\tN2\tN1-1 N3-0 bad", "1\tU1\t3/2/2026 9:05:00 AM\tN2\tN1-1 N3-0 bad"],
        "dev": ["2\tU2\t3/8/2026 11:00:00 PM\t\tN2-0"],
    }
    folders = {split: str(tmp_path / split) for split in news}
    for split in news:
        (tmp_path / split).mkdir()
        (tmp_path / split / "news.tsv").write_text("\n".join(news[split]) + "\n")
    (tmp_path / "train" / "behaviors.tsv").write_text("\n".join(log["train"]) + "\n")
    store = str(tmp_path / "store")
    with pytest.raises(FileNotFoundError, match="dev/behaviors.tsv"):
        campaigns.ingest_raw_files(spark, folders, store)
    assert not (tmp_path / "store").exists()
    (tmp_path / "dev" / "behaviors.tsv").write_text("\n".join(log["dev"]) + "\n")
    title = ' "A\\" title '
    lines = [("train", "1", 0, "U1", "N1", 1, 9, title, "news"), ("train", "1", 1, "U1", "N3", 0, 9, None, None)]
    for _ in range(2):
        got = campaigns.ingest_raw_files(spark, folders, store).collect()
        assert sorted(map(tuple, got), key=str) == sorted([*lines, *lines, ("dev", "2", 0, "U2", "N2", 0, 23, "", "")], key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_emails_list_what_can_be_shown(spark, folder, tmp_path):
    path = data_dir(folder)
    articles = {r.news_id: r for r in jobs.read_articles(spark, path).collect()}
    emails, bad = defaultdict(dict), 0
    for r in campaigns.read_campaign(spark, path, store_dir=str(tmp_path)).orderBy("rank").collect():
        found = articles.get(r.news_id)
        if found and found.title.strip() and found.url.strip():
            emails[(r.run_id, r.user_id, r.send_hour)].setdefault(r.news_id, (found.title, found.url))
        else:
            bad += 1
    got = campaigns.campaign_emails(spark, path, str(tmp_path)).collect()
    assert {tuple(r)[:3]: dict(zip(r.news_ids, zip(r.titles, r.urls))) for r in got} == emails
    assert all(r.news_ids == list(emails[tuple(r)[:3]]) for r in got) and len(got) == len(emails)
    assert spark.read.parquet(str(tmp_path / "quarantined_picks")).count() == bad
