SELECT message_id,
       received_at,
       if(json_type(doc, '$.commonLabels.alertname') = 'VARCHAR',
          doc ->> '$.commonLabels.alertname', 'UnknownAlert') AS alert_name,
       if(json_type(doc, '$.commonLabels.namespace') = 'VARCHAR',
          doc ->> '$.commonLabels.namespace', NULL) AS namespace,
       [entry ->> '$.pod' FOR entry IN json_extract(doc, '$.alerts[*]')[1:5]
                          IF json_type(entry, '$.pod') = 'VARCHAR'] AS pods
FROM {{parsed_messages}}
WHERE channel = 'alerts.webhook' AND doc IS NOT NULL
