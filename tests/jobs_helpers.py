"""Shared access to the job layer for tests."""

from feedrecon.jobs import Feeds


def feeds(spark, folder):
    return Feeds(spark, folder)
