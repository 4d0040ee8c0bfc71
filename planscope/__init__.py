"""planscope: health-plan search results as Spark DataFrame jobs.

Landed responses of a plan-search service are parsed, de-duplicated, paged
and flattened into benefit, deductible and plan tables, then analysed
(mental-health coverage, premiums, designs, collection quality).

Layout:
    functions/  column expressions (typed JSON access, text rules)
    sources/    readers, request building, paging, CSV export
    operators/  DataFrame -> DataFrame building blocks
    plans/      the jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming/  Structured Streaming versions of the landing jobs
"""
