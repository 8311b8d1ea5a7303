"""Readers and writers: input tables, text-file corpora, stored and text-layout indexes, result lines."""
