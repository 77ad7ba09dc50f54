"""Readers and writers: corpus tables and CSV files (:mod:`.corpus`), model bundles (:mod:`.bundle`)."""
