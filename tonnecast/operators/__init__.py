"""DataFrame -> DataFrame building blocks.

Every operator takes the series key columns as an argument, so one plan runs
over one series or millions; none of them loops over series on the driver.
"""
