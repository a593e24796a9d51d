"""Business queries composed from operators.

* ``marts``        - monthly revenue per supplier, category and employee, top-N per month
* ``sales``        - order totals, KPIs, running and yearly revenue, rollups, ABC classes,
                     discounts, price deviations, freight share, the wide sales fact
* ``customers``    - lifetime revenue, RFM scores, cohorts, purchase intervals, duplicates
* ``orders``       - shipping, backlog, extract lateness, versions, duplicate and corrected lines
* ``organization`` - stock, reorder alerts, unsold products, territories, reporting lines
* ``quality``      - primary-key violations, foreign-key orphans, column profiles
* ``approximate``  - sketch-based distinct counts, quantiles and heavy hitters
* ``baskets``      - product pairs and frequent product sets (FP-growth)
* ``forecast``     - monthly category revenue forecast
* ``segments``     - k-means customer segments
* ``staging``      - the staging store, nightly loads, latest-order and history tables
* ``exports``      - star-schema exports and the warehouse publish
* ``nightly``      - the restartable nightly run
* ``discovery``    - smallest keys of a table, references between columns
* ``periods``      - distinct customers of any period from stored daily summaries
* ``pseudonyms``   - warehouse tables without personal data
* ``text``         - token counts over document texts

``sql/`` holds DuckDB SQL that states the exact result of many of them.
"""
