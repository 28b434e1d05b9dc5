"""Operations for preparing large text corpora: dedup, filtering, scoring, mixing and packing.

Each module holds one operator with a general interface, and a job that reads a
folder of tables and applies it to the whole table it is meant for.
"""
