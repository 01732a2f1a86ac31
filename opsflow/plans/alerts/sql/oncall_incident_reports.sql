WITH first_replies AS (
    SELECT reply_to, min(message_id) AS reply_id
    FROM inbound_messages
    WHERE channel = 'oncall.reply'
    GROUP BY reply_to
)
SELECT w.message_id,
       w.alert_name,
       r.reply_id,
       h.severity,
       CASE h.severity WHEN 'low' THEN ':white_circle:' WHEN 'medium' THEN ':yellow_circle:'
                       WHEN 'high' THEN ':orange_circle:' WHEN 'critical' THEN ':red_circle:'
                       ELSE ':warning:' END
           || e' *On-call Alert Investigation*\n\n*Summary:* ' || h.summary
           || e'\n*Likely cause:* ' || h.likely_cause
           || e'\n\n*Evidence:*\n'
           || coalesce(array_to_string(['  • `' || item || '`' FOR item IN h.evidence], e'\n'), '')
           || e'\n\n*Recommended actions:*\n'
           || coalesce(array_to_string(['  • `' || item || '`' FOR item IN h.recommended_actions], e'\n'), '')
           AS report
FROM {{readable_webhooks}} w
LEFT JOIN first_replies r ON r.reply_to = w.message_id
LEFT JOIN {{parse_incident_hypotheses}} h ON h.message_id = r.reply_id
