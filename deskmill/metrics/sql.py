"""DuckDB SQL for the expected results of the binary classification reports."""

BINARY_CURVES = """
SELECT threshold, tp, fp, tp / (tp + fp) AS "precision",
       coalesce(tp / nullif(positives, 0), 0) AS recall, coalesce(fp / nullif(negatives, 0), 0) AS fpr,
       2 * tp / (tp + fp + positives) AS f1, 5 * tp / (tp + fp + 4 * positives) AS f2
FROM (
    SELECT threshold, (sum(sum(clicked)) OVER falling)::BIGINT AS tp,
           (sum(sum(1 - clicked)) OVER falling)::BIGINT AS fp,
           sum(sum(clicked)) OVER () AS positives, sum(sum(1 - clicked)) OVER () AS negatives
    FROM (SELECT features[1] AS threshold, clicked FROM labelled_points)
    WHERE clicked IN (0, 1) AND isfinite(threshold) GROUP BY threshold
    WINDOW falling AS (ORDER BY threshold DESC))"""

BINARY_AUC_BEST_THRESHOLD = f"""
WITH curve AS (
    SELECT *, lag(recall, 1, 0) OVER falling AS recall_before, lag(fpr, 1, 0) OVER falling AS fpr_before,
           lag("precision", 1, 1) OVER falling AS precision_before
    FROM ({BINARY_CURVES}) WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT coalesce(sum((fpr - fpr_before) * (recall + recall_before)) + (1 - max(fpr)) * (1 + max(recall)), 1) / 2
           AS auc_roc,
       coalesce(sum((recall - recall_before) * ("precision" + precision_before)), 0) / 2 AS auc_pr,
       arg_max(threshold, (f1, threshold)) AS best_threshold, max(f1) AS best_f1,
       arg_max(tp + fp, (f1, threshold)) AS predicted_positive
FROM curve"""
