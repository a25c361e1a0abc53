"""Readers and writers for tables, CSV, plain files, images and relational databases."""
