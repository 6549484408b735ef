"""Jobs that turn a text corpus into training data.

Each module holds one operator on DataFrames; ``corpus`` and ``conversations``
hold the jobs that read a folder of tables and apply them.
"""
