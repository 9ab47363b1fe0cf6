"""Tests for extracting contacts from activity titles. All names are fictional."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybook.sources.tables import read_table
from daybook.titles.contacts import time_by_contact
from tests.support import assert_same_rows, activities_from_titles, collect_tuples

TITLES = [
    "Reunião com Zélia Brandão, Diretora da ORBEX",
    "Zélia Brandão, Secretária de Gestão de Pessoas",
    "REUNIAO COM ZELIA BRANDAO, DIRETORA DA ORBEX",
    " telefonema para zélia brandão e zélia brandão",
    "Audiência com Rui de Tavel e Zélia Brandão Filha",
    "Visita técnica à Lumar & Tessil em Vila Nova",
    "Entrevista à Rádio Farol",
    "Deslocamento para Vila Nova",
    "Reunião sobre as metas de Dados Abertos",
    "Alinhamento com a assessoria",
    "x " * 10_000,
    "",
    None,
]


def test_precision_and_recall_on_labelled_titles(spark, sample_dir):
    lines = (
        Path(__file__).with_name("contact_labels.txt").read_text("utf-8").splitlines()
    )
    labels = dict(line.split(":") for line in lines if not line.startswith("#"))
    expected = {
        (int(activity_id), contact.strip().lower())
        for activity_id in labels
        for contact in labels[activity_id].split(";")
        if contact
    }
    activities_df = read_table(spark, sample_dir, "activities")
    extracted = time_by_contact(
        activities_df.withColumn("schedule_id", F.col("activity_id"))
    )
    extracted = extracted.filter(
        F.col("schedule_id").isin([int(activity_id) for activity_id in labels])
    )
    extracted = set(collect_tuples(extracted.select("schedule_id", F.lower("contact"))))
    assert len(extracted & expected) >= 0.95 * max(len(extracted), len(expected))


def test_supports_custom_patterns_for_other_languages(spark):
    activities_df = activities_from_titles(
        spark, ["Call with Ida Moss", "ida moss: lunch"]
    )
    contacts_df = time_by_contact(
        activities_df, {"person": [r"with (\p{Lu}\w+ \p{Lu}\w+)"]}
    )
    assert_same_rows(contacts_df.select("contact", "meeting_count"), [("Ida Moss", 2)])
