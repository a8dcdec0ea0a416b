"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator. An operator takes a DataFrame and the names of
its columns, keeps the caller's other columns unless its docstring says
otherwise, and replaces a column of the caller's that has the name of one of
its results. ``queries`` applies every operator to whole tables.
"""
