"""Operations on text corpora for training language models.

Each module holds one operator and the job that applies it to a landed
``documents`` or ``pages`` table.  Nothing outside this package imports it.
"""
