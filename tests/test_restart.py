"""Jobs that stopped go on in their folder, and read only finished writes."""

import os

import pytest
from reelrank.plans import jobs
from reelrank.plans.jobs import TrainParams
from reelrank.sources.versioned import complete_folders, write_once


def _ratings(spark):
    return spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(6) for m in range(4)],
                                 "user_id long, movie_id long, rating double")


def test_written_once(spark, scratch):
    first = write_once(spark.range(3), scratch + "/t")
    assert first.count() == write_once(spark.range(9), scratch + "/t").count() == 3
    assert len(complete_folders(spark, scratch + "/t/attempt=*")) == 1
    assert complete_folders(spark, scratch + "/none/*") == []


def test_training_job_starts_again_in_its_folder(spark, data_root, scratch):
    run = lambda steps: jobs.train_recommender_model(spark, data_root + "/sf0.001", scratch + "/job",
                                                     TrainParams(steps=steps))
    first = sorted(map(str, run(2).collect()))
    assert first == sorted(map(str, run(2).collect()))


@pytest.mark.parametrize("job", [jobs.recommend_all_users, jobs.baseline_report])
def test_report_jobs_start_again_in_their_folder(spark, data_root, scratch, job):
    run = lambda: sorted(map(str, job(spark, data_root + "/sf0.01", scratch + "/job").collect()))
    first = run()
    assert first and first == run()
