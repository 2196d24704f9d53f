-- Change in validation AUC between a product's consecutive model versions, by each version's latest evaluation.
WITH latest AS (
    SELECT provider, product_id, model_version, CASE WHEN isnan(val_auc) THEN NULL ELSE val_auc END AS val_auc
    FROM (SELECT DISTINCT evaluation_id, provider, product_id, model_version, evaluated_at, val_auc FROM model_evaluations)
    QUALIFY row_number() OVER (
        PARTITION BY provider, product_id, model_version ORDER BY evaluated_at DESC, evaluation_id DESC
    ) = 1
),
pairs AS (
    SELECT *, lag(model_version) OVER w AS previous_version, lag(val_auc) OVER w AS previous_val_auc
    FROM latest
    WINDOW w AS (PARTITION BY provider, product_id ORDER BY model_version)
)
SELECT provider, product_id, model_version, previous_version, val_auc, previous_val_auc,
    val_auc - previous_val_auc AS auc_change
FROM pairs
WHERE previous_version IS NOT NULL
