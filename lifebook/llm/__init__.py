"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its general interface, followed by the job
that applies it to the stored tables.  ``corpus_pipeline.py`` at the top of the
repository chains five of them.
"""
