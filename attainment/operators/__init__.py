"""DataFrame-to-DataFrame transforms of the assessment.

Every transform takes and returns DataFrames and is lazy; Catalyst sees the
whole pipeline as one plan.  Transforms that group by pairing accept a
`scope`: extra leading key columns (such as an assessment cycle) so several
independent assessments run as one job instead of a loop on the driver.
"""
