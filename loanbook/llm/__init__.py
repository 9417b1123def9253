"""Operators that prepare a text corpus for language-model training.

Each module holds one operator; ``queries`` applies them to the tables of a
corpus folder (``documents``, ``pages``, ``benchmark``). All of them take and
return DataFrames and keep their intermediate tables in the shared checkpoint
folder, so a lost executor costs a recomputation and never the result.
"""
