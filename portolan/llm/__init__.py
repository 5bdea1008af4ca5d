"""Operations for preparing text corpora: de-duplication, filtering, mixing, tokenising.

Every operator takes and returns DataFrames; each module's ``*_report`` function applies its
operator to the tables of a data folder. Vocabulary files are passed by path and travel to the
tasks with the job, so executors need no copy of them.
"""
