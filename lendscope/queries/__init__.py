"""Named entry points: functions that take ``(spark, data_dir)`` plus optional arguments.

Entry points that write data accept an ``output`` folder, which defaults to a scratch folder that is
deleted when the application exits. Each domain also has equivalent plain SQL for its functions;
see ``lendscope.queries.specs``.
"""
