"""Jobs of ``(spark, location)``: read the tables under ``location``, run one
operator over the whole tables, write what the job writes under the shared
folder, and return the result DataFrame."""
