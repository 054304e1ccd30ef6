"""Operations that prepare text for training language models.

Each module holds one operator with its general interface, and a small query
function of ``(spark, data_dir)`` that applies it to a stored table.
"""
